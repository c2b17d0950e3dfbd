-- Cart page lines per user: count and total; no shipping, no tax.
WITH shop AS (SELECT DISTINCT u_id FROM seller_profiles WHERE u_id IS NOT NULL),
lines AS (
  SELECT c.u_id, p.p_price * c.quantity AS sub FROM cart c JOIN products p ON p.p_id = c.p_id
  UNION ALL
  SELECT r.u_id, (CASE WHEN r.final_price IS NULL OR r.final_price = 0 THEN r.estimated_price ELSE r.final_price END) * r.quantity
  FROM custom_requests r JOIN shop ON shop.u_id = r.seller_id WHERE r.status = 'accepted'
), per AS (SELECT u_id, COUNT(*) AS n, SUM(sub) AS total FROM lines GROUP BY u_id)
SELECT u.u_id, CAST(COALESCE(per.n, 0) AS BIGINT) AS line_count,
       CAST(COALESCE(per.total, 0) AS DECIMAL(38,2)) AS total,
       CAST(0 AS DECIMAL(38,2)) AS shipping, CAST(0 AS DECIMAL(38,2)) AS tax
FROM users u LEFT JOIN per ON per.u_id = u.u_id
