-- Area per account and whether a 'seller' is blocked.
SELECT u_id,
       CASE WHEN u_role = 'admin' THEN 'admin' WHEN u_role = 'seller' THEN 'seller' ELSE 'buyer' END AS area,
       COALESCE(u_role = 'seller' AND approval_status IN ('Pending', 'Rejected'), false) AS blocked
FROM users
