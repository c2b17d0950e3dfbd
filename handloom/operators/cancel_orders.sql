-- Orders named by admins' cancellations become 'Cancelled'.
WITH c AS (SELECT DISTINCT seq, ts, kind, u_id, CASE WHEN json_valid(payload) THEN payload END AS payload FROM commands),
p AS (SELECT * FROM c WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END AND kind = 'order_cancel'),
ids AS (SELECT DISTINCT TRY_CAST(json_extract_string(p.payload, '$.order_id') AS BIGINT) AS order_id
        FROM p JOIN users s ON s.u_id = p.u_id AND s.u_role = 'admin')
SELECT o.order_id, CASE WHEN ids.order_id IS NOT NULL THEN 'Cancelled' ELSE o.order_status END AS order_status
FROM shop_orders o LEFT JOIN ids ON ids.order_id = o.order_id
