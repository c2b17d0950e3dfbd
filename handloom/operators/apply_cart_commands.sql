-- Cart commands replayed one at a time per (buyer, product) slot with a recursive query:
-- the state is (row count, quantity of the lowest row, quantity of the other rows, note).
WITH RECURSIVE c AS (SELECT DISTINCT seq, ts, kind, u_id, CASE WHEN json_valid(payload) THEN payload END AS payload FROM commands),
p AS (SELECT * FROM c WHERE kind IN ('cart_add', 'cart_set', 'cart_remove', 'cart_clear')
                        AND CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END),
cmd AS (
  SELECT seq, u_id, kind,
         CASE WHEN regexp_matches(json_extract_string(payload, '$.p_id'), '^\s*[+-]?[0-9]+\s*$')
              THEN CAST(trim(json_extract_string(payload, '$.p_id')) AS BIGINT) END AS p_id,
         CASE WHEN kind = 'cart_add' AND json_extract_string(payload, '$.quantity') IS NULL THEN 1
              WHEN regexp_matches(json_extract_string(payload, '$.quantity'), '^\s*[+-]?[0-9]+\s*$')
              THEN CAST(trim(json_extract_string(payload, '$.quantity')) AS BIGINT) END AS q,
         json_extract_string(payload, '$.note') AS note
  FROM p
),
ok AS (SELECT * FROM cmd WHERE kind = 'cart_clear'
       OR (p_id IS NOT NULL AND (kind = 'cart_remove' OR q IS NOT NULL))),
stored AS (
  SELECT u_id, p_id, COUNT(*) AS n, arg_min_null(quantity, cart_id) AS low_q,
         COALESCE(SUM(quantity), 0) - COALESCE(arg_min_null(quantity, cart_id), 0) AS rest_q,
         COUNT(quantity) < COUNT(*) AS has_null_q, arg_min_null(custom_note, cart_id) AS note
  FROM cart GROUP BY u_id, p_id
),
slots AS (SELECT DISTINCT u_id, p_id FROM ok WHERE kind <> 'cart_clear' UNION SELECT u_id, p_id FROM stored),
ev AS (
  SELECT s.u_id, s.p_id, o.seq, o.kind, o.q, o.note FROM slots s JOIN ok o
    ON o.u_id = s.u_id AND (o.kind = 'cart_clear' OR o.p_id = s.p_id)
),
ordered AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY u_id, p_id ORDER BY seq) AS k FROM ev),
walk AS (
  SELECT s.u_id, s.p_id, 0 AS k, COALESCE(st.n, 0) AS n, st.low_q, COALESCE(st.rest_q, 0) AS rest_q, st.note
  FROM slots s LEFT JOIN stored st ON st.u_id IS NOT DISTINCT FROM s.u_id AND st.p_id IS NOT DISTINCT FROM s.p_id
  UNION ALL
  SELECT w.u_id, w.p_id, o.k,
         CASE WHEN o.kind IN ('cart_clear', 'cart_remove') THEN 0
              WHEN o.kind = 'cart_set' AND o.q < 1 THEN 0
              WHEN o.kind = 'cart_add' AND w.n = 0 THEN 1 ELSE w.n END,
         CASE WHEN o.kind IN ('cart_clear', 'cart_remove') OR (o.kind = 'cart_set' AND o.q < 1) THEN NULL
              WHEN o.kind = 'cart_add' AND w.n = 0 THEN o.q
              WHEN o.kind = 'cart_add' THEN w.low_q + o.q
              WHEN o.kind = 'cart_set' AND w.n > 0 THEN o.q ELSE w.low_q END,
         CASE WHEN o.kind IN ('cart_clear', 'cart_remove') OR (o.kind = 'cart_set' AND o.q < 1) THEN 0
              WHEN o.kind = 'cart_add' AND w.n = 0 THEN 0
              WHEN o.kind = 'cart_set' AND w.n > 0 THEN o.q * (w.n - 1) ELSE w.rest_q END,
         CASE WHEN o.kind IN ('cart_clear', 'cart_remove') OR (o.kind = 'cart_set' AND o.q < 1) THEN NULL
              WHEN o.kind = 'cart_add' THEN o.note ELSE w.note END
  FROM walk w JOIN ordered o ON o.u_id = w.u_id AND o.p_id IS NOT DISTINCT FROM w.p_id AND o.k = w.k + 1
),
final AS (SELECT * FROM walk QUALIFY ROW_NUMBER() OVER (PARTITION BY u_id, p_id ORDER BY k DESC) = 1)
SELECT u_id, p_id, CAST(n AS BIGINT) AS rows, CAST(low_q + rest_q AS BIGINT) AS quantity, note AS custom_note
FROM final WHERE n > 0
