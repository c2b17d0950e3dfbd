-- Accounts of any role with status 'Pending', newest first.
WITH shop AS (SELECT u_id, arg_min_null(shop_name, sp_id) AS shop_name FROM seller_profiles WHERE u_id IS NOT NULL GROUP BY u_id)
SELECT u.u_id, u.u_name, u.u_email, u.u_role, u.created_at, shop.shop_name,
       CAST(ROW_NUMBER() OVER (ORDER BY u.created_at DESC NULLS LAST, u.u_id) AS INTEGER) AS rank
FROM users u LEFT JOIN shop ON shop.u_id = u.u_id WHERE u.approval_status = 'Pending'
