-- The 21 newest products of an existing category.
WITH img AS (SELECT p_id, arg_min_null(image_url, img_id) AS image_url FROM product_images GROUP BY p_id),
r AS (SELECT p.*, c.c_name, ROW_NUMBER() OVER (ORDER BY p.created_at DESC NULLS LAST, p.p_id) AS rk
      FROM products p JOIN categories c ON c.c_id = p.c_id)
SELECT CAST(rk AS INTEGER) AS rank, r.p_id, r.p_name AS product_name, r.p_price AS price, r.c_name AS category_name, img.image_url
FROM r LEFT JOIN img ON img.p_id = r.p_id WHERE rk <= 21
