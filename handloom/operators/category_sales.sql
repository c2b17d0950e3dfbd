-- Units and gross catalog revenue per category and order month, orders not exactly 'cancelled'.
SELECT p.c_id, c.c_name AS category_name, strftime(o.created_at, '%Y-%m') AS month,
       CAST(SUM(oi.quantity) AS BIGINT) AS units,
       CAST(SUM(oi.price * oi.quantity) AS DECIMAL(38,2)) AS gross_revenue
FROM order_items oi JOIN products p ON p.p_id = oi.p_id
JOIN shop_orders o ON o.order_id = oi.order_id
LEFT JOIN categories c ON c.c_id = p.c_id
WHERE o.order_status IS NOT NULL AND o.order_status <> 'cancelled'
GROUP BY p.c_id, c.c_name, strftime(o.created_at, '%Y-%m')
