-- One row per line of an existing order, ranked within the buyer.
WITH img AS (SELECT p_id, arg_min_null(image_url, img_id) AS image_url FROM product_images GROUP BY p_id),
shop AS (SELECT u_id, arg_min_null(shop_name, sp_id) AS shop_name FROM seller_profiles WHERE u_id IS NOT NULL GROUP BY u_id)
SELECT o.u_id, o.order_id, oi.oi_id, o.total_amount, o.order_status, o.created_at, oi.quantity, oi.price,
       COALESCE(p.p_name, oi.product_name) AS product_name,
       COALESCE(CASE WHEN p.p_id IS NOT NULL THEN img.image_url END, cr.reference_image) AS image_url,
       shop.shop_name,
       CAST(ROW_NUMBER() OVER (PARTITION BY o.u_id ORDER BY o.created_at DESC NULLS LAST, oi.oi_id) AS INTEGER) AS rank
FROM order_items oi
JOIN shop_orders o ON o.order_id = oi.order_id
LEFT JOIN products p ON p.p_id = oi.p_id
LEFT JOIN img ON img.p_id = p.p_id
LEFT JOIN custom_requests cr ON cr.cr_id = oi.custom_request_id
LEFT JOIN shop ON shop.u_id = CASE WHEN p.p_id IS NOT NULL THEN p.seller_id ELSE cr.seller_id END
