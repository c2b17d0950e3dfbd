-- The four lowest other product ids of the same category.
WITH img AS (SELECT p_id, arg_min_null(image_url, img_id) AS image_url FROM product_images GROUP BY p_id),
pairs AS (
  SELECT a.p_id, b.p_id AS related_p_id,
         ROW_NUMBER() OVER (PARTITION BY a.p_id ORDER BY b.p_id) AS rank
  FROM products a JOIN products b ON a.c_id = b.c_id AND a.p_id <> b.p_id
)
SELECT pairs.p_id, CAST(pairs.rank AS INTEGER) AS rank, pairs.related_p_id,
       p.p_name AS product_name, p.p_price AS price, img.image_url
FROM pairs JOIN products p ON p.p_id = pairs.related_p_id
LEFT JOIN img ON img.p_id = pairs.related_p_id
WHERE pairs.rank <= 4
