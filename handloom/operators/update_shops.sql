-- A seller's latest shop edit overwrites the three fields of all the seller's profiles.
WITH c AS (SELECT DISTINCT seq, ts, kind, u_id, CASE WHEN json_valid(payload) THEN payload END AS payload FROM commands),
p AS (SELECT * FROM c WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END AND kind = 'shop_update'),
e AS (SELECT p.seq, p.u_id, json_extract_string(p.payload, '$.shop_name') AS s,
             json_extract_string(p.payload, '$.seller_bio') AS b,
             json_extract_string(p.payload, '$.workshop_address') AS w
      FROM p JOIN users x ON x.u_id = p.u_id AND x.u_role = 'seller'),
last AS (SELECT u_id, max(seq) AS seq FROM e GROUP BY u_id)
SELECT sp.sp_id, sp.u_id,
       CASE WHEN last.u_id IS NULL THEN sp.shop_name ELSE e.s END AS shop_name,
       CASE WHEN last.u_id IS NULL THEN sp.seller_bio ELSE e.b END AS seller_bio,
       CASE WHEN last.u_id IS NULL THEN sp.workshop_address ELSE e.w END AS workshop_address
FROM seller_profiles sp LEFT JOIN last ON last.u_id = sp.u_id LEFT JOIN e ON e.seq = last.seq
