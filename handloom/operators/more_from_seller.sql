-- Four lowest other product ids of the same seller, for sellers with a shop profile.
WITH img AS (SELECT p_id, arg_min_null(image_url, img_id) AS image_url FROM product_images GROUP BY p_id),
pairs AS (
  SELECT a.p_id, b.p_id AS other_p_id, ROW_NUMBER() OVER (PARTITION BY a.p_id ORDER BY b.p_id) AS rk
  FROM products a JOIN products b ON a.seller_id = b.seller_id AND a.p_id <> b.p_id
  WHERE a.seller_id IN (SELECT u_id FROM seller_profiles WHERE u_id IS NOT NULL)
)
SELECT pairs.p_id, CAST(rk AS INTEGER) AS rank, other_p_id, p.p_name AS product_name, p.p_price AS price, img.image_url
FROM pairs JOIN products p ON p.p_id = pairs.other_p_id LEFT JOIN img ON img.p_id = pairs.other_p_id WHERE rk <= 4
