-- Orders of known buyers: totals by exact status and the open order value.
SELECT CAST(COUNT(*) AS BIGINT) AS total,
       CAST(COUNT(*) FILTER (WHERE order_status IS NULL OR order_status NOT IN ('Delivered','Cancelled')) AS BIGINT) AS active,
       CAST(COUNT(*) FILTER (WHERE order_status = 'Delivered') AS BIGINT) AS completed,
       CAST(COUNT(*) FILTER (WHERE order_status = 'Cancelled') AS BIGINT) AS cancelled,
       CAST(COALESCE(SUM(total_amount) FILTER (WHERE order_status IS NULL OR order_status NOT IN ('Delivered','Cancelled')), 0) AS DECIMAL(38,4)) AS open_order_value
FROM shop_orders WHERE u_id IN (SELECT u_id FROM users)
