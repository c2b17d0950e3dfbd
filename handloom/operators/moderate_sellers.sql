-- Admin decisions on existing targets: the last one fixes the status; approval at any point
-- sets role 'Seller'.
WITH c AS (SELECT DISTINCT seq, ts, kind, u_id, CASE WHEN json_valid(payload) THEN payload END AS payload FROM commands),
p AS (SELECT * FROM c WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END),
d AS (
  SELECT p.seq, TRY_CAST(json_extract_string(p.payload, '$.target_u_id') AS BIGINT) AS target,
         json_extract_string(p.payload, '$.action') AS action
  FROM p JOIN users s ON s.u_id = p.u_id AND s.u_role = 'admin'
  WHERE p.kind = 'seller_decision'
),
ok AS (SELECT * FROM d WHERE target IN (SELECT u_id FROM users) AND action IN ('approve', 'reject')),
agg AS (SELECT target, arg_max(action, seq) AS last, bool_or(action = 'approve') AS approved
        FROM ok GROUP BY target)
SELECT u.u_id, CASE WHEN agg.approved THEN 'Seller' ELSE u.u_role END AS u_role,
       CASE WHEN agg.last = 'approve' THEN 'Approved' WHEN agg.last = 'reject' THEN 'Rejected'
            ELSE u.approval_status END AS approval_status
FROM users u LEFT JOIN agg ON agg.target = u.u_id
