-- Four best-rated products per product seller, then most (image-multiplied) reviews.
WITH img AS (SELECT p_id, arg_min_null(image_url, img_id) AS image_url, COUNT(*) AS n FROM product_images GROUP BY p_id),
rev AS (SELECT p_id, AVG(rating) AS a, COUNT(*) AS n FROM reviews GROUP BY p_id),
c AS (
  SELECT p.seller_id, p.p_id, p.p_name AS product_name, p.p_price AS price, img.image_url,
         CAST(rev.a AS DOUBLE) AS avg_rating,
         CAST(COALESCE(rev.n, 0) * GREATEST(COALESCE(img.n, 0), 1) AS BIGINT) AS review_count
  FROM products p LEFT JOIN img ON img.p_id = p.p_id LEFT JOIN rev ON rev.p_id = p.p_id
), r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY seller_id ORDER BY avg_rating DESC NULLS LAST, review_count DESC, p_id) AS rk FROM c)
SELECT seller_id, CAST(rk AS INTEGER) AS rank, p_id, product_name, price, image_url, avg_rating, review_count
FROM r WHERE rk <= 4
