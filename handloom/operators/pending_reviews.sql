-- Lines of delivered orders whose product the buyer has not reviewed.
SELECT u.u_id, CAST(COUNT(x.order_id) AS BIGINT) AS pending_reviews
FROM users u LEFT JOIN (
  SELECT o.u_id, oi.order_id FROM order_items oi JOIN shop_orders o ON o.order_id = oi.order_id
  WHERE o.order_status = 'delivered'
    AND NOT EXISTS (SELECT 1 FROM reviews r WHERE r.u_id = o.u_id AND r.p_id = oi.p_id)
) x ON x.u_id = u.u_id
GROUP BY u.u_id
