-- Pairs present after all accepted toggles, with the time of the last one.
WITH c AS (SELECT DISTINCT seq, ts, kind, u_id, CASE WHEN json_valid(payload) THEN payload END AS payload FROM commands),
p AS (SELECT * FROM c WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END AND kind = 'wishlist_toggle' AND u_id IS NOT NULL),
t AS (SELECT seq, ts, u_id, TRY_CAST(json_extract_string(payload, '$.p_id') AS BIGINT) AS p_id FROM p)
SELECT u_id, p_id, arg_max(ts, seq) AS created_at FROM t WHERE p_id IS NOT NULL AND p_id <> 0
GROUP BY u_id, p_id HAVING COUNT(*) % 2 = 1
