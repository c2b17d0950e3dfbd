-- Cards of category 1 with occasion exactly 'Diwali', ranked by mean rating (NULL last).
WITH img AS (SELECT p_id, arg_min_null(image_url, img_id) AS image_url, COUNT(*) AS n FROM product_images GROUP BY p_id),
rev AS (SELECT p_id, AVG(rating) AS avg_rating, COUNT(*) AS n FROM reviews GROUP BY p_id),
shop AS (SELECT u_id, arg_min_null(shop_name, sp_id) AS shop_name FROM seller_profiles WHERE u_id IS NOT NULL GROUP BY u_id),
hit AS (SELECT * FROM products WHERE c_id = 1 AND p_occasion = 'Diwali'),
cards AS (
  SELECT hit.p_id, hit.p_name AS product_name, hit.p_price AS price, img.image_url, shop.u_id AS seller_id,
         shop.shop_name, c.c_name AS category_name, CAST(rev.avg_rating AS DOUBLE) AS avg_rating,
         CAST(COALESCE(rev.n, 0) * GREATEST(COALESCE(img.n, 0), 1) AS BIGINT) AS review_count, hit.p_occasion
  FROM hit LEFT JOIN img ON img.p_id = hit.p_id LEFT JOIN rev ON rev.p_id = hit.p_id
  LEFT JOIN shop ON shop.u_id = hit.seller_id LEFT JOIN categories c ON c.c_id = hit.c_id
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY avg_rating DESC NULLS LAST, p_id) AS INTEGER) AS rank, *,
       review_count > 5 AS bestseller
FROM cards
