-- Recipients of applied seller decisions, new requests, request decisions and paid requests.
WITH c AS (SELECT DISTINCT seq, ts, kind, u_id, CASE WHEN json_valid(payload) THEN payload END AS payload FROM commands),
p AS (SELECT * FROM c WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END),
sd AS (
  SELECT p.seq, CASE WHEN json_extract_string(p.payload, '$.action') = 'approve' THEN 'seller_approved'
                     ELSE 'seller_rejected' END AS event,
         TRY_CAST(json_extract_string(p.payload, '$.target_u_id') AS BIGINT) AS recipient_u_id
  FROM p JOIN users s ON s.u_id = p.u_id AND s.u_role = 'admin'
  WHERE p.kind = 'seller_decision' AND json_extract_string(p.payload, '$.action') IN ('approve', 'reject')
    AND TRY_CAST(json_extract_string(p.payload, '$.target_u_id') AS BIGINT) IN (SELECT u_id FROM users)
),
rs AS (
  SELECT seq, 'request_created' AS event, TRY_CAST(json_extract_string(payload, '$.seller_id') AS BIGINT) AS recipient_u_id
  FROM p WHERE kind = 'request_submit' AND u_id IS NOT NULL
),
rd AS (
  SELECT p.seq, CASE WHEN json_extract_string(p.payload, '$.action') = 'accept' THEN 'request_accepted'
                     ELSE 'request_rejected' END AS event, r.u_id AS recipient_u_id
  FROM p JOIN users s ON s.u_id = p.u_id AND s.u_role = 'seller'
  JOIN custom_requests r ON r.cr_id = TRY_CAST(json_extract_string(p.payload, '$.cr_id') AS BIGINT) AND r.seller_id = p.u_id
  WHERE p.kind = 'request_decision'
),
ck AS (SELECT seq, u_id FROM p WHERE kind = 'checkout' AND u_id IS NOT NULL),
fck AS (SELECT ck.* FROM ck WHERE seq = (SELECT min(k2.seq) FROM ck k2 WHERE k2.u_id = ck.u_id)),
ok AS (
  SELECT fck.* FROM fck
  WHERE ((SELECT COUNT(*) FROM cart WHERE cart.u_id = fck.u_id)
         + (SELECT COUNT(*) FROM custom_requests r WHERE r.u_id = fck.u_id AND r.status = 'accepted')) > 0
    AND NOT EXISTS (SELECT 1 FROM cart LEFT JOIN products pr ON pr.p_id = cart.p_id
                    WHERE cart.u_id = fck.u_id AND pr.p_id IS NULL)
),
paid AS (
  SELECT ok.seq, 'request_paid' AS event, r.seller_id AS recipient_u_id
  FROM ok JOIN custom_requests r ON r.u_id = ok.u_id AND r.status = 'accepted'
),
ev AS (SELECT * FROM sd UNION ALL SELECT * FROM rs UNION ALL SELECT * FROM rd UNION ALL SELECT * FROM paid)
SELECT DISTINCT ev.seq, ev.event, ev.recipient_u_id, u.u_email AS recipient_email
FROM ev JOIN users u ON u.u_id = ev.recipient_u_id WHERE u.u_email IS NOT NULL
