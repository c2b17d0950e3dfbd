-- Requests per user in total, pending and accepted.
SELECT u.u_id, CAST(COUNT(r.cr_id) AS BIGINT) AS total_requests,
       CAST(COUNT(r.cr_id) FILTER (WHERE r.status = 'pending') AS BIGINT) AS pending_requests,
       CAST(COUNT(r.cr_id) FILTER (WHERE r.status = 'accepted') AS BIGINT) AS accepted_requests
FROM users u LEFT JOIN custom_requests r ON r.u_id = u.u_id GROUP BY u.u_id
