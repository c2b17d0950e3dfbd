-- Exact-role seller counts, buyers and pending applications.
SELECT CAST(COUNT(*) FILTER (WHERE u_role = 'seller') AS BIGINT) AS total_sellers,
       CAST(COUNT(*) FILTER (WHERE u_role = 'seller' AND approval_status = 'Approved') AS BIGINT) AS active_sellers,
       CAST(COUNT(*) FILTER (WHERE u_role = 'seller' AND approval_status = 'Rejected') AS BIGINT) AS suspended_sellers,
       CAST(COUNT(*) FILTER (WHERE u_role = 'buyer') AS BIGINT) AS total_buyers,
       CAST(COUNT(*) FILTER (WHERE approval_status = 'Pending') AS BIGINT) AS pending_apps
FROM users
