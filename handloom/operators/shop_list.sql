-- Shops of existing owners in binary name order (NULL first).
SELECT sp.sp_id, sp.u_id AS seller_id, sp.shop_name, u.first_name, u.last_name,
       CAST(ROW_NUMBER() OVER (ORDER BY sp.shop_name NULLS FIRST, sp.sp_id) AS INTEGER) AS rank
FROM seller_profiles sp JOIN users u ON u.u_id = sp.u_id
