-- Share of orders per bucket, statuses compared ignoring case.
WITH b AS (
  SELECT CASE lower(order_status) WHEN 'delivered' THEN 'completed' WHEN 'cancelled' THEN 'cancelled'
                                  WHEN 'refunded' THEN 'refunded' ELSE 'active' END AS bucket
  FROM shop_orders
), k AS (SELECT * FROM (VALUES ('completed'), ('active'), ('cancelled'), ('refunded')) t(bucket)),
n AS (SELECT bucket, COUNT(*) AS n FROM b GROUP BY bucket),
tot AS (SELECT COUNT(*) AS all_n FROM shop_orders)
SELECT k.bucket, CAST(COALESCE(n.n, 0) AS BIGINT) AS orders,
       CASE WHEN tot.all_n > 0 THEN 100.0 * COALESCE(n.n, 0) / tot.all_n ELSE 0.0 END AS percent
FROM k LEFT JOIN n ON n.bucket = k.bucket CROSS JOIN tot
