-- Profiles of existing owners with owner name and member-since time.
SELECT sp.sp_id, sp.u_id AS seller_id, sp.shop_name, sp.shop_description, sp.seller_bio, sp.address,
       sp.workshop_address, u.u_name AS owner_name, u.created_at AS member_since
FROM seller_profiles sp JOIN users u ON u.u_id = sp.u_id
