-- All orders and active ones per user.
SELECT u.u_id,
       CAST(COUNT(o.order_id) AS BIGINT) AS total_orders,
       CAST(COUNT(o.order_id) FILTER (WHERE o.order_status IN ('pending','confirmed','processing','shipped')) AS BIGINT) AS active_orders
FROM users u LEFT JOIN shop_orders o ON o.u_id = u.u_id
GROUP BY u.u_id
