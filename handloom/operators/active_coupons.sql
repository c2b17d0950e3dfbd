-- The coupon in force just before each checkout: the buyer's latest claim of an exact
-- active code after the buyer's previous checkout.
WITH c AS (SELECT DISTINCT seq, ts, kind, u_id, CASE WHEN json_valid(payload) THEN payload END AS payload FROM commands),
p AS (SELECT * FROM c WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END),
ck AS (SELECT seq, u_id FROM p WHERE kind = 'checkout'),
cl AS (
  SELECT p.seq, p.u_id, cp.cp_code AS code, cp.cp_discount_perc AS pct
  FROM p JOIN coupons cp ON cp.cp_code = json_extract_string(p.payload, '$.code')
  WHERE p.kind = 'coupon_claim' AND cp.cp_status = 'active'
),
prev AS (
  SELECT ck.seq, ck.u_id,
         (SELECT max(k2.seq) FROM ck k2 WHERE k2.u_id = ck.u_id AND k2.seq < ck.seq) AS prev_seq
  FROM ck
)
SELECT prev.seq, prev.u_id, arg_max(cl.code, cl.seq) AS coupon_code,
       arg_max(cl.pct, cl.seq) AS discount_perc
FROM prev LEFT JOIN cl ON cl.u_id = prev.u_id AND cl.seq < prev.seq
                      AND (prev.prev_seq IS NULL OR cl.seq > prev.prev_seq)
GROUP BY prev.seq, prev.u_id
