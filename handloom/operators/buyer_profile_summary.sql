-- Per user: orders, requests, pending reviews, cart units and wishlist size.
WITH c AS (SELECT DISTINCT seq, ts, kind, u_id, CASE WHEN json_valid(payload) THEN payload END AS payload FROM commands),
t AS (SELECT u_id, TRY_CAST(json_extract_string(payload, '$.p_id') AS BIGINT) AS p_id
      FROM c WHERE kind = 'wishlist_toggle' AND u_id IS NOT NULL AND CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END),
w AS (SELECT u_id, COUNT(*) AS n FROM (SELECT u_id, p_id FROM t WHERE p_id IS NOT NULL AND p_id <> 0
      GROUP BY u_id, p_id HAVING COUNT(*) % 2 = 1) x GROUP BY u_id),
o AS (SELECT u_id, COUNT(*) AS total, COUNT(*) FILTER (WHERE order_status IN ('pending','confirmed','processing','shipped')) AS active
      FROM shop_orders GROUP BY u_id),
r AS (SELECT u_id, COUNT(*) AS total, COUNT(*) FILTER (WHERE status = 'pending') AS pending,
             COUNT(*) FILTER (WHERE status = 'accepted') AS accepted FROM custom_requests GROUP BY u_id),
pr AS (
  SELECT o.u_id, COUNT(*) AS n FROM order_items oi JOIN shop_orders o ON o.order_id = oi.order_id
  WHERE o.order_status = 'delivered'
    AND NOT EXISTS (SELECT 1 FROM reviews rv WHERE rv.u_id = o.u_id AND rv.p_id = oi.p_id)
  GROUP BY o.u_id
),
ct AS (SELECT u_id, SUM(quantity) AS units FROM cart GROUP BY u_id)
SELECT u.u_id, CAST(COALESCE(o.total, 0) AS BIGINT) AS total_orders, CAST(COALESCE(o.active, 0) AS BIGINT) AS active_orders,
       CAST(COALESCE(r.total, 0) AS BIGINT) AS total_requests, CAST(COALESCE(r.pending, 0) AS BIGINT) AS pending_requests,
       CAST(COALESCE(r.accepted, 0) AS BIGINT) AS accepted_requests, CAST(COALESCE(pr.n, 0) AS BIGINT) AS pending_reviews,
       CAST(COALESCE(ct.units, 0) AS BIGINT) AS cart_units, CAST(COALESCE(w.n, 0) AS BIGINT) AS wishlist_size
FROM users u LEFT JOIN o ON o.u_id = u.u_id LEFT JOIN r ON r.u_id = u.u_id LEFT JOIN pr ON pr.u_id = u.u_id
LEFT JOIN ct ON ct.u_id = u.u_id LEFT JOIN w ON w.u_id = u.u_id
