-- Headline counts, product and order summaries (exact statuses) and the top shop by revenue (any case).
WITH counted AS (SELECT order_id FROM shop_orders WHERE order_status IS NOT NULL AND lower(order_status) <> 'cancelled'),
rev AS (
  SELECT seller_id, SUM(amt) AS revenue FROM (
    SELECT p.seller_id, oi.price * oi.quantity AS amt FROM order_items oi JOIN products p ON p.p_id = oi.p_id
    WHERE oi.order_id IN (SELECT order_id FROM counted)
    UNION ALL
    SELECT cr.seller_id, oi.price * oi.quantity FROM order_items oi JOIN custom_requests cr ON cr.cr_id = oi.custom_request_id
    WHERE oi.is_custom = 1 AND oi.order_id IN (SELECT order_id FROM counted)
  ) x GROUP BY seller_id
),
board AS (
  SELECT s.u_id AS seller_id, COALESCE(rev.revenue, 0) AS revenue
  FROM (SELECT DISTINCT u_id FROM seller_profiles) s LEFT JOIN rev ON rev.seller_id = s.u_id
),
top AS (SELECT seller_id FROM board ORDER BY revenue DESC, seller_id NULLS FIRST LIMIT 1),
known AS (SELECT * FROM shop_orders WHERE u_id IN (SELECT u_id FROM users))
SELECT (SELECT CAST(COUNT(*) AS BIGINT) FROM users WHERE u_role = 'seller') AS total_sellers,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM users WHERE u_role = 'buyer') AS total_buyers,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM products WHERE p_status = 'Active') AS live_products,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM users WHERE approval_status = 'Pending') AS pending_approvals,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM products) AS products_total,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM products WHERE p_status = 'Pending') AS products_pending,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM products WHERE p_status = 'Reported') AS products_reported,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM known) AS orders_total,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM known WHERE order_status IS NULL OR order_status NOT IN ('Delivered', 'Cancelled')) AS orders_active,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM known WHERE order_status = 'Delivered') AS orders_completed,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM known WHERE order_status = 'Cancelled') AS orders_cancelled,
       (SELECT CAST(COALESCE(SUM(total_amount), 0) AS DECIMAL(38,4)) FROM known
         WHERE order_status IS NULL OR order_status NOT IN ('Delivered', 'Cancelled')) AS open_order_value,
       (SELECT seller_id FROM top) AS top_shop_id
