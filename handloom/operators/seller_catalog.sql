-- Every product with its rating and image-multiplied review count, newest first per seller.
WITH img AS (SELECT p_id, arg_min_null(image_url, img_id) AS image_url, COUNT(*) AS n FROM product_images GROUP BY p_id),
rev AS (SELECT p_id, AVG(rating) AS a, COUNT(*) AS n FROM reviews GROUP BY p_id)
SELECT p.seller_id, p.p_id, p.p_name AS product_name, p.p_price AS price, img.image_url,
       CAST(rev.a AS DOUBLE) AS avg_rating,
       CAST(COALESCE(rev.n, 0) * GREATEST(COALESCE(img.n, 0), 1) AS BIGINT) AS review_count,
       CAST(ROW_NUMBER() OVER (PARTITION BY p.seller_id ORDER BY p.created_at DESC NULLS LAST, p.p_id) AS INTEGER) AS rank
FROM products p LEFT JOIN img ON img.p_id = p.p_id LEFT JOIN rev ON rev.p_id = p.p_id
