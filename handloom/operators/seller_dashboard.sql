-- Revenue parts, orders touched and pending requests for every 'seller' account.
WITH counted AS (
  SELECT order_id FROM shop_orders
  WHERE order_status IS NOT NULL AND order_status <> 'cancelled'
), cat AS (
  SELECT p.seller_id, SUM(oi.price * oi.quantity) AS amt
  FROM order_items oi JOIN products p ON p.p_id = oi.p_id
  WHERE oi.order_id IN (SELECT order_id FROM counted)
  GROUP BY p.seller_id
), cus AS (
  SELECT cr.seller_id, SUM(oi.price * oi.quantity) AS amt
  FROM order_items oi JOIN custom_requests cr ON cr.cr_id = oi.custom_request_id
  WHERE oi.is_custom = 1 AND oi.order_id IN (SELECT order_id FROM counted)
  GROUP BY cr.seller_id
), owned AS (
  SELECT p.seller_id AS owner, oi.order_id FROM order_items oi JOIN products p ON p.p_id = oi.p_id
  UNION
  SELECT cr.seller_id, oi.order_id FROM order_items oi
  JOIN custom_requests cr ON cr.cr_id = oi.custom_request_id
), oc AS (
  SELECT owner, COUNT(DISTINCT order_id) AS n FROM owned
  WHERE order_id IN (SELECT order_id FROM shop_orders) GROUP BY owner
), pend AS (
  SELECT seller_id, COUNT(*) AS n FROM custom_requests WHERE status = 'pending' GROUP BY seller_id
)
SELECT u.u_id AS seller_id,
       CAST(COALESCE(cat.amt, 0) AS DECIMAL(38,2)) AS catalog_revenue,
       CAST(COALESCE(cus.amt, 0) AS DECIMAL(38,2)) AS custom_revenue,
       CAST(COALESCE(cat.amt, 0) + COALESCE(cus.amt, 0) AS DECIMAL(38,2)) AS total_revenue,
       CAST(COALESCE(oc.n, 0) AS BIGINT) AS order_count,
       CAST(COALESCE(pend.n, 0) AS BIGINT) AS pending_requests
FROM users u
LEFT JOIN cat ON cat.seller_id = u.u_id
LEFT JOIN cus ON cus.seller_id = u.u_id
LEFT JOIN oc ON oc.owner = u.u_id
LEFT JOIN pend ON pend.seller_id = u.u_id
WHERE u.u_role = 'seller'
