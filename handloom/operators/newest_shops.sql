-- Four shops with the highest profile id among existing owners.
SELECT CAST(ROW_NUMBER() OVER (ORDER BY sp.sp_id DESC) AS INTEGER) AS rank, sp.sp_id, sp.u_id AS seller_id,
       sp.shop_name, sp.shop_description, u.u_name
FROM seller_profiles sp JOIN users u ON u.u_id = sp.u_id
ORDER BY sp.sp_id DESC LIMIT 4
