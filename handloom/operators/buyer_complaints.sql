-- Accepted complaints with the order number when that order exists, newest first per buyer.
WITH c AS (SELECT DISTINCT seq, ts, kind, u_id, CASE WHEN json_valid(payload) THEN payload END AS payload FROM commands),
p AS (SELECT * FROM c WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END AND kind = 'complaint' AND u_id IS NOT NULL),
t AS (SELECT seq, ts, u_id, TRY_CAST(json_extract_string(payload, '$.order_id') AS BIGINT) AS order_id,
             regexp_replace(json_extract_string(payload, '$.text'), '^[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]+|[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]+$', '', 'g') AS complaint_text
      FROM p)
SELECT t.seq, t.u_id, t.complaint_text, 'open' AS complaint_status, t.ts AS created_at, t.order_id,
       CASE WHEN o.order_id IS NOT NULL THEN CAST(t.order_id AS VARCHAR) END AS order_number,
       CAST(ROW_NUMBER() OVER (PARTITION BY t.u_id ORDER BY t.ts DESC NULLS LAST, t.seq) AS INTEGER) AS rank
FROM t LEFT JOIN (SELECT DISTINCT order_id FROM shop_orders) o ON o.order_id = t.order_id
WHERE COALESCE(t.complaint_text, '') <> ''
