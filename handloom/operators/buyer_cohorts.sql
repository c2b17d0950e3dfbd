WITH counted AS (
  SELECT u_id, date_trunc('month', created_at) AS month, total_amount FROM shop_orders
  WHERE u_id IS NOT NULL AND created_at IS NOT NULL
    AND coalesce(lower(order_status), '') <> 'cancelled'),
firsts AS (SELECT u_id, min(month) AS first_month FROM counted GROUP BY u_id),
sizes AS (SELECT first_month, count(*) AS cohort_size FROM firsts GROUP BY first_month)
SELECT strftime(first_month, '%Y-%m') AS cohort_month,
       date_diff('month', first_month, month) AS months_since, any_value(cohort_size) AS cohort_size,
       count(DISTINCT u_id) AS buyers, count(*) AS orders, sum(coalesce(total_amount, 0)) AS revenue,
       count(DISTINCT u_id) / any_value(cohort_size) AS retention
FROM counted JOIN firsts USING (u_id) JOIN sizes USING (first_month)
GROUP BY first_month, month
