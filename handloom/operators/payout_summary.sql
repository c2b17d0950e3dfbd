-- Latest month with sales pays 90% of its gross; lifetime gross and net per seller.
WITH m AS (
  SELECT p.seller_id, strftime(o.created_at, '%Y-%m') AS month, SUM(oi.price * oi.quantity) AS gross
  FROM order_items oi JOIN products p ON p.p_id = oi.p_id JOIN shop_orders o ON o.order_id = oi.order_id
  WHERE o.order_status IS NOT NULL AND o.order_status <> 'cancelled'
  GROUP BY 1, 2
), s AS (
  SELECT seller_id, max(month) AS last_sales_month, arg_max_null(gross, month) * 0.90 AS payout,
         SUM(gross) AS lifetime_gross FROM m GROUP BY seller_id
), ids AS (SELECT u_id AS seller_id FROM users WHERE u_role = 'seller' UNION SELECT seller_id FROM s)
SELECT ids.seller_id, s.last_sales_month, CAST(CASE WHEN s.last_sales_month IS NULL THEN 0 ELSE s.payout END AS DECIMAL(38,4)) AS payout,
       CAST(COALESCE(s.lifetime_gross, 0) AS DECIMAL(38,2)) AS lifetime_gross,
       CAST(COALESCE(s.lifetime_gross, 0) * 0.90 AS DECIMAL(38,4)) AS lifetime_net
FROM ids LEFT JOIN s ON s.seller_id IS NOT DISTINCT FROM ids.seller_id
