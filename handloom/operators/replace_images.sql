-- The owner's latest upload with a non-empty name replaces a product's images.
WITH c AS (SELECT DISTINCT seq, ts, kind, u_id, CASE WHEN json_valid(payload) THEN payload END AS payload FROM commands),
p AS (SELECT * FROM c WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END AND kind = 'images_replace'),
r AS (
  SELECT p.seq, pr.p_id, list_filter(CAST(json_extract(p.payload, '$.files') AS VARCHAR[]), lambda x: x IS NOT NULL AND x <> '') AS names
  FROM p JOIN products pr ON pr.p_id = TRY_CAST(json_extract_string(p.payload, '$.p_id') AS BIGINT)
  JOIN users s ON s.u_id = p.u_id AND s.u_role = 'seller' AND pr.seller_id = p.u_id
), last AS (SELECT p_id, arg_max(names, seq) AS names FROM r WHERE len(names) > 0 GROUP BY p_id),
imgs AS (
  SELECT p_id, CAST(ROW_NUMBER() OVER (PARTITION BY p_id ORDER BY img_id) AS INTEGER) AS position, image_url
  FROM product_images WHERE p_id NOT IN (SELECT p_id FROM last) OR p_id IS NULL
  UNION ALL
  SELECT p_id, CAST(i AS INTEGER), 'static/uploads/products/' || p_id || '_' || names[i]
  FROM last, range(1, len(names) + 1) t(i)
)
SELECT * FROM imgs
