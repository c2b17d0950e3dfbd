-- The lowest-id image and the image count of every p_id in product_images.
SELECT p_id, arg_min_null(image_url, img_id) AS image_url, CAST(COUNT(*) AS BIGINT) AS image_count
FROM product_images GROUP BY p_id
