-- Requests of known buyers per seller, newest first.
SELECT r.cr_id, r.seller_id, u.u_name AS buyer_name, r.product_type, r.product_size, r.color_complexity,
       r.personalization_details, r.quantity, r.estimated_price, r.final_price, r.status, r.created_at,
       CAST(ROW_NUMBER() OVER (PARTITION BY r.seller_id ORDER BY r.created_at DESC NULLS LAST, r.cr_id) AS INTEGER) AS rank
FROM custom_requests r JOIN users u ON u.u_id = r.u_id
