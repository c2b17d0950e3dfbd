-- Gateway amount in paise (truncated), currency and receipt per buyer with a basket.
WITH c AS (SELECT DISTINCT seq, ts, kind, u_id, CASE WHEN json_valid(payload) THEN payload END AS payload FROM commands),
p AS (SELECT * FROM c WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END),
lastck AS (SELECT u_id, max(seq) AS last FROM p WHERE kind = 'checkout' GROUP BY u_id),
cl AS (
  SELECT p.seq, p.u_id, cp.cp_discount_perc AS pct
  FROM p JOIN coupons cp ON cp.cp_code = json_extract_string(p.payload, '$.code')
  WHERE p.kind = 'coupon_claim' AND cp.cp_status = 'active'
),
coup AS (SELECT cl.u_id, arg_max(cl.pct, cl.seq) AS pct FROM cl LEFT JOIN lastck l ON l.u_id = cl.u_id
         WHERE l.last IS NULL OR cl.seq > l.last GROUP BY cl.u_id),
lines AS (
  SELECT c.u_id, p.p_price * c.quantity AS sub FROM cart c JOIN products p ON p.p_id = c.p_id
  UNION ALL
  SELECT u_id, (CASE WHEN final_price IS NULL OR final_price = 0 THEN estimated_price ELSE final_price END) * quantity
  FROM custom_requests WHERE status = 'accepted'
),
s AS (SELECT u_id, SUM(sub) AS subtotal FROM lines GROUP BY u_id)
SELECT s.u_id, CAST(trunc((s.subtotal - s.subtotal * COALESCE(coup.pct, 0) * 0.01) * 100) AS BIGINT) AS amount_paise,
       'INR' AS currency, 'receipt_' || CAST(s.u_id AS VARCHAR) AS receipt
FROM s LEFT JOIN coup ON coup.u_id = s.u_id
