-- partial: new review ids are not fixed, so r_id is left out.
-- Accepted reviews (rating 1-5, non-blank comment) per (user, product): latest values; the
-- stored pair keeps its time, a new pair takes the first command's time.
WITH c AS (SELECT DISTINCT seq, ts, kind, u_id, CASE WHEN json_valid(payload) THEN payload END AS payload FROM commands),
p AS (SELECT * FROM c WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END),
r AS (
  SELECT seq, ts, u_id, TRY_CAST(json_extract_string(payload, '$.p_id') AS BIGINT) AS p_id,
         TRY_CAST(json_extract_string(payload, '$.rating') AS INTEGER) AS rating,
         regexp_replace(json_extract_string(payload, '$.comment'), '^[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]+|[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]+$', '', 'g') AS comment
  FROM p WHERE kind = 'review' AND u_id IS NOT NULL
),
ok AS (SELECT * FROM r WHERE p_id IS NOT NULL AND rating BETWEEN 1 AND 5 AND COALESCE(comment, '') <> ''),
agg AS (SELECT u_id, p_id, arg_max(rating, seq) AS rating, arg_max(comment, seq) AS comment,
               arg_min(ts, seq) AS first_ts FROM ok GROUP BY u_id, p_id),
stored AS (SELECT u_id, p_id, arg_min(created_at, r_id) AS created FROM reviews GROUP BY u_id, p_id)
SELECT agg.u_id, agg.p_id, agg.rating, agg.comment,
       CASE WHEN stored.u_id IS NULL THEN agg.first_ts ELSE stored.created END AS created_at,
       stored.u_id IS NULL AS is_new
FROM agg LEFT JOIN stored ON stored.u_id = agg.u_id AND stored.p_id = agg.p_id
