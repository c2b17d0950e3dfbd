-- All products with the shop reached through the owner's account, newest first.
WITH shop AS (SELECT u_id, arg_min_null(shop_name, sp_id) AS shop_name FROM seller_profiles WHERE u_id IS NOT NULL GROUP BY u_id),
owner_shop AS (SELECT u.u_id, shop.shop_name FROM users u JOIN shop ON shop.u_id = u.u_id)
SELECT p.p_id, p.seller_id, p.p_name, p.p_price, p.p_stock, p.p_status, p.created_at, os.shop_name,
       CAST(ROW_NUMBER() OVER (ORDER BY p.created_at DESC NULLS LAST, p.p_id) AS INTEGER) AS rank
FROM products p LEFT JOIN owner_shop os ON os.u_id = p.seller_id
