-- Requests with status exactly 'pending' per seller account.
SELECT u.u_id AS seller_id, CAST(COUNT(r.cr_id) AS BIGINT) AS pending_requests
FROM users u LEFT JOIN custom_requests r ON r.seller_id = u.u_id AND r.status = 'pending'
WHERE u.u_role = 'seller' GROUP BY u.u_id
