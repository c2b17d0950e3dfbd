-- Placeholder rows padding every product to three images.
WITH n AS (SELECT p.p_id, COUNT(i.img_id) AS c FROM products p LEFT JOIN product_images i ON i.p_id = p.p_id GROUP BY p.p_id)
SELECT p_id, CAST(pos AS INTEGER) AS position, 'https://img.placeholder.example/' || pos || '.jpg' AS image_url
FROM n, range(0, 3) t(pos) WHERE pos >= c
