-- Per seller and order month: gross catalog revenue of orders not exactly 'cancelled'.
SELECT p.seller_id,
       strftime(o.created_at, '%Y-%m') AS month,
       CAST(SUM(oi.price * oi.quantity) AS DECIMAL(38,2)) AS gross_revenue,
       CAST(SUM(oi.price * oi.quantity) * 0.10 AS DECIMAL(38,4)) AS commission,
       CAST(SUM(oi.price * oi.quantity) * 0.90 AS DECIMAL(38,4)) AS net_earnings
FROM order_items oi
JOIN products p ON p.p_id = oi.p_id
JOIN shop_orders o ON o.order_id = oi.order_id
WHERE o.order_status IS NOT NULL AND o.order_status <> 'cancelled'
GROUP BY p.seller_id, strftime(o.created_at, '%Y-%m')
