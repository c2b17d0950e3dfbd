-- Six best-rated products (unrated last), newest first among equals.
WITH img AS (SELECT p_id, arg_min_null(image_url, img_id) AS image_url, COUNT(*) AS n FROM product_images GROUP BY p_id),
rev AS (SELECT p_id, AVG(rating) AS a, COUNT(*) AS n FROM reviews GROUP BY p_id),
shop AS (SELECT u_id, arg_min_null(shop_name, sp_id) AS shop_name FROM seller_profiles WHERE u_id IS NOT NULL GROUP BY u_id),
c AS (
  SELECT p.p_id, p.p_name AS product_name, p.p_price AS price, img.image_url, shop.u_id AS seller_id, shop.shop_name,
         CAST(rev.a AS DOUBLE) AS avg_rating, CAST(COALESCE(rev.n, 0) * GREATEST(COALESCE(img.n, 0), 1) AS BIGINT) AS review_count,
         p.created_at
  FROM products p LEFT JOIN img ON img.p_id = p.p_id LEFT JOIN rev ON rev.p_id = p.p_id LEFT JOIN shop ON shop.u_id = p.seller_id
), r AS (SELECT *, ROW_NUMBER() OVER (ORDER BY avg_rating DESC NULLS LAST, created_at DESC NULLS LAST, p_id) AS rk FROM c)
SELECT CAST(rk AS INTEGER) AS rank, p_id, product_name, price, image_url, seller_id, shop_name, avg_rating, review_count
FROM r WHERE rk <= 6
