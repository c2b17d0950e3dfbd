-- Catalog lines of existing products, once per image (fan-out) and once with the first image.
WITH l AS (SELECT oi.order_id, oi.oi_id, p.p_id, p.p_name AS product_name, oi.quantity, oi.price
           FROM order_items oi JOIN products p ON p.p_id = oi.p_id),
first AS (SELECT p_id, min(img_id) AS img_id, arg_min_null(image_url, img_id) AS image_url FROM product_images GROUP BY p_id)
SELECT true AS fanout, l.*, i.img_id, i.image_url FROM l LEFT JOIN product_images i ON i.p_id = l.p_id
UNION ALL
SELECT false, l.*, first.img_id, first.image_url FROM l LEFT JOIN first ON first.p_id = l.p_id
