-- Four lowest-id products for each of two occasions, with image and shop.
WITH img AS (SELECT p_id, arg_min_null(image_url, img_id) AS image_url FROM product_images GROUP BY p_id),
shop AS (SELECT u_id, arg_min_null(shop_name, sp_id) AS shop_name FROM seller_profiles WHERE u_id IS NOT NULL GROUP BY u_id),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY p_occasion ORDER BY p_id) AS rk FROM products
      WHERE p_occasion IN ('Valentine''s', 'Diwali'))
SELECT r.p_occasion AS occasion, CAST(rk AS INTEGER) AS rank, r.p_id, r.p_name AS product_name, r.p_price AS price,
       img.image_url, shop.u_id AS seller_id, shop.shop_name
FROM r LEFT JOIN img ON img.p_id = r.p_id LEFT JOIN shop ON shop.u_id = r.seller_id WHERE rk <= 4
