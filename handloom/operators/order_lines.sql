-- Order lines with current name, image and line total.
WITH img AS (SELECT p_id, arg_min_null(image_url, img_id) AS image_url FROM product_images GROUP BY p_id)
SELECT oi.order_id, oi.oi_id, oi.quantity, oi.price,
       CAST(oi.price * oi.quantity AS DECIMAL(29,2)) AS line_total,
       COALESCE(p.p_name, oi.product_name) AS product_name, p.p_id,
       COALESCE(CASE WHEN p.p_id IS NOT NULL THEN img.image_url END, cr.reference_image) AS image_url
FROM order_items oi
LEFT JOIN products p ON p.p_id = oi.p_id
LEFT JOIN img ON img.p_id = p.p_id
LEFT JOIN custom_requests cr ON cr.cr_id = oi.custom_request_id
