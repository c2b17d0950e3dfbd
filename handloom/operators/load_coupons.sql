-- Admin-loaded codes not yet stored: the lowest-seq command of a code wins.
WITH c AS (SELECT DISTINCT seq, ts, kind, u_id, CASE WHEN json_valid(payload) THEN payload END AS payload FROM commands),
p AS (SELECT * FROM c WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END AND kind = 'coupon_load'),
l AS (
  SELECT p.seq, p.ts, json_extract_string(p.payload, '$.code') AS code,
         TRY_CAST(json_extract_string(p.payload, '$.discount') AS INTEGER) AS pct
  FROM p JOIN users s ON s.u_id = p.u_id AND s.u_role = 'admin'
), ok AS (SELECT * FROM l WHERE code IS NOT NULL AND pct IS NOT NULL AND code NOT IN (SELECT cp_code FROM coupons)),
first AS (SELECT code, arg_min(pct, seq) AS pct, arg_min(ts, seq) AS ts FROM ok GROUP BY code)
SELECT cp_code, cp_discount_perc, cp_status, created_at FROM coupons
UNION ALL
SELECT code, pct, 'active', ts FROM first
