-- One card per product; review_count is multiplied by the image count.
WITH img AS (
  SELECT p_id, arg_min_null(image_url, img_id) AS image_url, COUNT(*) AS image_count
  FROM product_images GROUP BY p_id
), rev AS (
  SELECT p_id, AVG(rating) AS avg_rating, COUNT(*) AS n FROM reviews GROUP BY p_id
), shop AS (
  SELECT u_id, arg_min_null(shop_name, sp_id) AS shop_name FROM seller_profiles
  WHERE u_id IS NOT NULL GROUP BY u_id
)
SELECT p.p_id, p.p_name AS product_name, p.p_price AS price, p.p_description AS description,
       img.image_url, CAST(COALESCE(img.image_count, 0) AS BIGINT) AS image_count,
       shop.u_id AS seller_id, shop.shop_name, c.c_name AS category_name,
       CAST(rev.avg_rating AS DOUBLE) AS avg_rating,
       CAST(COALESCE(rev.n, 0) AS BIGINT) AS true_review_count,
       CAST(COALESCE(rev.n, 0) * GREATEST(COALESCE(img.image_count, 0), 1) AS BIGINT) AS review_count
FROM products p
LEFT JOIN img ON img.p_id = p.p_id
LEFT JOIN rev ON rev.p_id = p.p_id
LEFT JOIN shop ON shop.u_id = p.seller_id
LEFT JOIN categories c ON c.c_id = p.c_id
