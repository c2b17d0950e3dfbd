-- Each buyer's first checkout, priced from the stored cart and accepted requests, with the
-- coupon claimed before it; refused when the basket is empty or holds a deleted product.
WITH c AS (SELECT DISTINCT seq, ts, kind, u_id, CASE WHEN json_valid(payload) THEN payload END AS payload FROM commands),
p AS (SELECT * FROM c WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END),
ck AS (SELECT seq, u_id, payload FROM p WHERE kind = 'checkout' AND u_id IS NOT NULL),
fck AS (SELECT ck.* FROM ck WHERE seq = (SELECT min(k2.seq) FROM ck k2 WHERE k2.u_id = ck.u_id)),
cartl AS (
  SELECT c.u_id, c.cart_id, c.quantity, pr.p_price, pr.seller_id, pr.p_id IS NOT NULL AS ex
  FROM cart c LEFT JOIN products pr ON pr.p_id = c.p_id
),
reql AS (
  SELECT u_id, cr_id, quantity, seller_id,
         CASE WHEN final_price IS NULL OR final_price = 0 THEN estimated_price ELSE final_price END AS price
  FROM custom_requests WHERE status = 'accepted'
),
basket AS (
  SELECT u_id, COUNT(*) AS n, SUM(amt) AS sub, bool_and(ex) AS all_ex FROM (
    SELECT u_id, p_price * quantity AS amt, ex FROM cartl
    UNION ALL SELECT u_id, price * quantity, true FROM reql) x
  GROUP BY u_id
),
cl AS (
  SELECT p.seq, p.u_id, cp.cp_code AS code, cp.cp_discount_perc AS pct
  FROM p JOIN coupons cp ON cp.cp_code = json_extract_string(p.payload, '$.code')
  WHERE p.kind = 'coupon_claim' AND cp.cp_status = 'active'
),
coup AS (
  SELECT fck.u_id, arg_max(cl.code, cl.seq) AS code, arg_max(cl.pct, cl.seq) AS pct
  FROM fck JOIN cl ON cl.u_id = fck.u_id AND cl.seq < fck.seq GROUP BY fck.u_id
),
sel AS (
  SELECT u.u_id,
         CASE WHEN (SELECT COUNT(*) FROM cartl WHERE cartl.u_id = u.u_id) > 0
              THEN (SELECT arg_min_null(seller_id, cart_id) FROM cartl WHERE cartl.u_id = u.u_id)
              ELSE (SELECT arg_min_null(seller_id, cr_id) FROM reql WHERE reql.u_id = u.u_id) END AS seller_id
  FROM fck u
)
SELECT fck.u_id, fck.seq AS checkout_seq, CAST(b.sub AS DECIMAL(38,2)) AS subtotal,
       CAST(b.sub * COALESCE(coup.pct, 0) * 0.01 AS DECIMAL(38,4)) AS discount,
       CAST(b.sub - b.sub * COALESCE(coup.pct, 0) * 0.01 AS DECIMAL(38,4)) AS total,
       coup.code AS coupon_used,
       CASE WHEN json_extract_string(fck.payload, '$.paid') = 'true' THEN 'confirmed' ELSE 'pending' END AS order_status,
       CASE WHEN json_extract_string(fck.payload, '$.paid') = 'true' THEN 'razorpay'
            ELSE COALESCE(json_extract_string(fck.payload, '$.payment_method'), 'cod') END AS payment_method,
       sel.seller_id, CAST(b.n AS BIGINT) AS line_count
FROM fck JOIN basket b ON b.u_id = fck.u_id AND b.all_ex
LEFT JOIN coup ON coup.u_id = fck.u_id LEFT JOIN sel ON sel.u_id = fck.u_id
