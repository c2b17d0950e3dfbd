-- Exact mean rating rounded half to even at one decimal (integer arithmetic), stars, count.
WITH r AS (SELECT p_id, SUM(rating) AS s, COUNT(rating) AS n, COUNT(*) AS c FROM reviews GROUP BY p_id),
q AS (
  SELECT p.p_id, r.s, r.n, r.c,
         CASE WHEN r.n > 0 THEN (r.s * 10) // r.n END AS q10,
         CASE WHEN r.n > 0 THEN r.s * 10 - ((r.s * 10) // r.n) * r.n END AS rem
  FROM products p LEFT JOIN r ON r.p_id = p.p_id
), t AS (
  SELECT p_id, c,
         CASE WHEN n > 0 THEN q10 + CASE WHEN 2 * rem > n OR (2 * rem = n AND q10 % 2 = 1) THEN 1 ELSE 0 END
              ELSE 0 END AS tenths
  FROM q
)
SELECT p_id, CAST(tenths / 10.0 AS DECIMAL(3,1)) AS avg_rating, CAST(tenths // 10 AS INTEGER) AS stars,
       CAST(COALESCE(c, 0) AS BIGINT) AS review_count
FROM t
