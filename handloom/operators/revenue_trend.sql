-- Daily value of orders not cancelled (any case) over the 30 days ending 2026-12-31.
WITH days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2026-12-02', DATE '2027-01-01', INTERVAL 1 DAY) t(d)),
o AS (
  SELECT CAST(created_at AS DATE) AS day, SUM(total_amount) AS v, COUNT(*) AS n FROM shop_orders
  WHERE lower(order_status) IS DISTINCT FROM 'cancelled' GROUP BY 1
)
SELECT days.day, CAST(COALESCE(o.v, 0) AS DECIMAL(38,4)) AS value, CAST(COALESCE(o.n, 0) AS BIGINT) AS order_count
FROM days LEFT JOIN o ON o.day = days.day
