-- Reviews of existing products by existing users, newest first per product.
SELECT r.r_id, r.p_id, r.u_id, u.u_name AS reviewer_name, r.rating, r.comment, r.created_at,
       CAST(ROW_NUMBER() OVER (PARTITION BY r.p_id ORDER BY r.created_at DESC NULLS LAST, r.r_id) AS INTEGER) AS rank
FROM reviews r JOIN users u ON u.u_id = r.u_id WHERE r.p_id IN (SELECT p_id FROM products)
