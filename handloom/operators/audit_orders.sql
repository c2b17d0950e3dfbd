WITH amounts AS (
  SELECT o.order_id, count(i.oi_id) AS n, coalesce(sum(i.price * i.quantity), 0) AS lines,
         coalesce(any_value(o.total_amount), 0) AS total, coalesce(any_value(o.discount_amount), 0) AS discount,
         any_value(o.coupon_used) AS code, any_value(o.u_id) AS u_id
  FROM shop_orders o LEFT JOIN order_items i USING (order_id) GROUP BY o.order_id),
due AS (SELECT a.*, lines * coalesce(cp_discount_perc, 0) * 0.01 AS due
        FROM amounts a LEFT JOIN coupons ON cp_code = code)
SELECT order_id, 'total' AS problem, lines - discount AS expected, total AS stored FROM due
WHERE total <> lines - discount
UNION ALL SELECT order_id, 'discount', due, discount FROM due WHERE discount <> due
UNION ALL SELECT order_id, 'no_lines', NULL, NULL FROM due WHERE n = 0
UNION ALL SELECT order_id, 'unknown_buyer', NULL, NULL FROM due
WHERE u_id IS NULL OR u_id NOT IN (SELECT u_id FROM users)
