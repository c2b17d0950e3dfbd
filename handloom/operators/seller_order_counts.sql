-- Distinct existing orders holding a line of the seller's product or request.
WITH owned AS (
  SELECT p.seller_id AS owner, oi.order_id FROM order_items oi JOIN products p ON p.p_id = oi.p_id
  UNION
  SELECT cr.seller_id, oi.order_id FROM order_items oi JOIN custom_requests cr ON cr.cr_id = oi.custom_request_id
), n AS (SELECT owner, COUNT(DISTINCT order_id) AS n FROM owned WHERE order_id IN (SELECT order_id FROM shop_orders) GROUP BY owner)
SELECT u.u_id AS seller_id, CAST(COALESCE(n.n, 0) AS BIGINT) AS order_count
FROM users u LEFT JOIN n ON n.owner = u.u_id WHERE u.u_role = 'seller'
