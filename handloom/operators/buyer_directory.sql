-- Buyer accounts, newest first.
SELECT u_id, u_name, u_email, phone_number, approval_status, created_at,
       CAST(ROW_NUMBER() OVER (ORDER BY created_at DESC NULLS LAST, u_id) AS INTEGER) AS rank
FROM users WHERE u_role = 'buyer'
