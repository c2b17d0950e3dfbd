-- Each buyer's three latest orders holding an existing product, with that product shown.
WITH img AS (SELECT p_id, arg_min_null(image_url, img_id) AS image_url FROM product_images GROUP BY p_id),
shown AS (
  SELECT oi.order_id, arg_min(p.p_id, oi.oi_id) AS p_id FROM order_items oi JOIN products p ON p.p_id = oi.p_id
  GROUP BY oi.order_id
), ranked AS (
  SELECT o.*, shown.p_id,
         ROW_NUMBER() OVER (PARTITION BY o.u_id ORDER BY o.created_at DESC NULLS LAST, o.order_id) AS rk
  FROM shop_orders o JOIN shown ON shown.order_id = o.order_id
)
SELECT ranked.u_id, CAST(rk AS INTEGER) AS rank, ranked.order_id, ranked.total_amount, ranked.order_status,
       ranked.created_at, p.p_name AS product_name, img.image_url
FROM ranked JOIN products p ON p.p_id = ranked.p_id LEFT JOIN img ON img.p_id = ranked.p_id
WHERE rk <= 3
