-- Each seller's products with category, main image and low-stock flag, newest first.
WITH img AS (SELECT p_id, arg_min_null(image_url, img_id) AS image_url FROM product_images GROUP BY p_id)
SELECT p.seller_id, p.p_id, p.p_name, p.p_price, p.p_stock, p.p_status, c.c_name, img.image_url AS main_image,
       p.p_stock <= 5 AS low_stock,
       CAST(ROW_NUMBER() OVER (PARTITION BY p.seller_id ORDER BY p.created_at DESC NULLS LAST, p.p_id) AS INTEGER) AS rank
FROM products p LEFT JOIN categories c ON c.c_id = p.c_id LEFT JOIN img ON img.p_id = p.p_id
