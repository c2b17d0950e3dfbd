-- Headline counts with exact role and status values.
SELECT (SELECT CAST(COUNT(*) AS BIGINT) FROM users WHERE u_role = 'seller') AS total_sellers,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM users WHERE u_role = 'buyer') AS total_buyers,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM products WHERE p_status = 'Active') AS live_products,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM users WHERE approval_status = 'Pending') AS pending_approvals
