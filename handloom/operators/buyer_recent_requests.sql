-- Each buyer's three latest custom requests.
WITH r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY u_id ORDER BY created_at DESC NULLS LAST, cr_id) AS rk FROM custom_requests)
SELECT u_id, CAST(rk AS INTEGER) AS rank, cr_id, request_details, status, created_at FROM r WHERE rk <= 3
