-- Cart page lines (requests of sellers without a shop hidden) and checkout lines (all kept).
WITH img AS (SELECT p_id, arg_min_null(image_url, img_id) AS image_url FROM product_images GROUP BY p_id),
shop AS (SELECT u_id, arg_min_null(shop_name, sp_id) AS shop_name FROM seller_profiles WHERE u_id IS NOT NULL GROUP BY u_id),
prod AS (
  SELECT 'product' AS line_type, c.cart_id AS ref_id, c.u_id, p.p_name AS name, p.p_price AS price,
         c.quantity, shop.shop_name, img.image_url, true AS has_shop
  FROM cart c JOIN products p ON p.p_id = c.p_id LEFT JOIN img ON img.p_id = p.p_id
  LEFT JOIN shop ON shop.u_id = p.seller_id
), cust AS (
  SELECT 'custom' AS line_type, r.cr_id AS ref_id, r.u_id, 'Custom ' || r.product_type AS name,
         CASE WHEN r.final_price IS NULL OR r.final_price = 0 THEN r.estimated_price ELSE r.final_price END AS price,
         r.quantity, shop.shop_name, r.reference_image AS image_url, shop.u_id IS NOT NULL AS has_shop
  FROM custom_requests r LEFT JOIN shop ON shop.u_id = r.seller_id WHERE r.status = 'accepted'
), lines AS (SELECT * FROM prod UNION ALL SELECT * FROM cust)
SELECT f.for_checkout, line_type, ref_id, u_id, name, price, quantity,
       CAST(price * quantity AS DECIMAL(38,2)) AS subtotal, shop_name, image_url
FROM lines CROSS JOIN (VALUES (false), (true)) f(for_checkout)
WHERE f.for_checkout OR has_shop
