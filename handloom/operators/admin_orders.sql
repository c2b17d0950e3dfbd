-- Orders of known buyers with header shop, first product name, first image and line count.
WITH shop AS (SELECT u_id, arg_min_null(shop_name, sp_id) AS shop_name FROM seller_profiles WHERE u_id IS NOT NULL GROUP BY u_id),
firstimg AS (SELECT p_id, arg_min_null(image_url, img_id) AS image_url FROM product_images GROUP BY p_id),
pname AS (
  SELECT oi.order_id, arg_min_null(p.p_name, oi.oi_id) AS p_name
  FROM order_items oi JOIN products p ON p.p_id = oi.p_id GROUP BY oi.order_id
), pimg AS (
  SELECT oi.order_id, arg_min_null(f.image_url, oi.oi_id) AS p_image
  FROM order_items oi JOIN firstimg f ON f.p_id = oi.p_id GROUP BY oi.order_id
), cnt AS (SELECT order_id, COUNT(*) AS n FROM order_items GROUP BY order_id)
SELECT o.order_id, u.u_name AS buyer_name, o.order_status, o.total_amount, o.created_at, shop.shop_name,
       pname.p_name, pimg.p_image, CAST(COALESCE(cnt.n, 0) AS BIGINT) AS item_count
FROM shop_orders o JOIN users u ON u.u_id = o.u_id
LEFT JOIN shop ON shop.u_id = o.seller_id
LEFT JOIN pname ON pname.order_id = o.order_id
LEFT JOIN pimg ON pimg.order_id = o.order_id
LEFT JOIN cnt ON cnt.order_id = o.order_id
