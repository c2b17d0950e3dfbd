-- The latest admin decision on an existing product.
WITH c AS (SELECT DISTINCT seq, ts, kind, u_id, CASE WHEN json_valid(payload) THEN payload END AS payload FROM commands),
p AS (SELECT * FROM c WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END AND kind = 'product_decision'),
d AS (SELECT p.seq, TRY_CAST(json_extract_string(p.payload, '$.p_id') AS BIGINT) AS p_id,
             json_extract_string(p.payload, '$.action') AS action
      FROM p JOIN users s ON s.u_id = p.u_id AND s.u_role = 'admin'),
last AS (SELECT p_id, arg_max(action, seq) AS action FROM d
         WHERE action IN ('approve', 'reject') AND p_id IN (SELECT p_id FROM products) GROUP BY p_id)
SELECT pr.p_id, CASE last.action WHEN 'approve' THEN 'Active' WHEN 'reject' THEN 'Rejected' ELSE pr.p_status END AS p_status
FROM products pr LEFT JOIN last ON last.p_id = pr.p_id
