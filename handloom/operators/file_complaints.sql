-- partial: new complaint ids are not fixed, so comp_id is left out.
-- Complaints with non-blank text, order number kept when it is an integer.
WITH c AS (SELECT DISTINCT seq, ts, kind, u_id, CASE WHEN json_valid(payload) THEN payload END AS payload FROM commands),
p AS (SELECT * FROM c WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END AND kind = 'complaint' AND u_id IS NOT NULL),
t AS (SELECT seq, ts, u_id, TRY_CAST(json_extract_string(payload, '$.order_id') AS BIGINT) AS o_id,
             regexp_replace(json_extract_string(payload, '$.text'), '^[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]+|[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]+$', '', 'g') AS complaint_text
      FROM p)
SELECT seq, u_id, o_id, complaint_text, 'open' AS complaint_status, ts AS created_at
FROM t WHERE COALESCE(complaint_text, '') <> ''
