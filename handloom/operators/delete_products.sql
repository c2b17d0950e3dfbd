-- The first allowed delete of an existing product: an admin (images too) or its owner.
WITH c AS (SELECT DISTINCT seq, ts, kind, u_id, CASE WHEN json_valid(payload) THEN payload END AS payload FROM commands),
p AS (SELECT * FROM c WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END AND kind = 'product_delete'),
d AS (
  SELECT p.seq, pr.p_id, s.u_role = 'admin' AS by_admin
  FROM p JOIN products pr ON pr.p_id = TRY_CAST(json_extract_string(p.payload, '$.p_id') AS BIGINT)
  JOIN users s ON s.u_id = p.u_id
  WHERE s.u_role = 'admin' OR (s.u_role = 'seller' AND pr.seller_id = p.u_id)
), first AS (SELECT p_id, arg_min(seq, seq) AS seq, arg_min(by_admin, seq) AS by_admin FROM d GROUP BY p_id)
SELECT first.p_id, first.seq, CASE WHEN by_admin THEN 'admin' ELSE 'owner' END AS deleted_by,
       CAST(CASE WHEN by_admin THEN (SELECT COUNT(*) FROM product_images i WHERE i.p_id = first.p_id) ELSE 0 END AS BIGINT) AS images_removed
FROM first
