-- Requests to sellers with a shop and an account, with labels and effective price.
WITH shop AS (SELECT u_id, arg_min_null(shop_name, sp_id) AS shop_name FROM seller_profiles WHERE u_id IS NOT NULL GROUP BY u_id)
SELECT r.cr_id, r.u_id, r.product_type, r.product_size, r.color_complexity, r.urgency, r.quantity,
       r.estimated_price, r.final_price, r.status, r.created_at, shop.shop_name,
       s.first_name || ' ' || s.last_name AS seller_name, s.phone_number AS seller_phone,
       CASE WHEN r.final_price IS NULL OR r.final_price = 0 THEN r.estimated_price ELSE r.final_price END AS effective_price,
       CASE r.status WHEN 'accepted' THEN 'Approved' WHEN 'ordered' THEN 'Paid & Confirmed' ELSE r.status END AS status_label,
       CASE WHEN TRY_CAST(trim(r.urgency) AS DOUBLE) > 0 THEN 'Rush' ELSE 'Standard' END AS urgency_label
FROM custom_requests r JOIN shop ON shop.u_id = r.seller_id JOIN users s ON s.u_id = r.seller_id
