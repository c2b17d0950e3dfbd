-- Images of existing products, URLs normalised, numbered by upload order.
SELECT img_id, p_id,
       CAST(ROW_NUMBER() OVER (PARTITION BY p_id ORDER BY img_id) AS INTEGER) AS position,
       CASE WHEN starts_with(image_url, 'http') THEN image_url
            ELSE '/static/uploads/products/' || split_part(image_url, '/', -1) END AS image_url
FROM product_images WHERE p_id IN (SELECT p_id FROM products)
