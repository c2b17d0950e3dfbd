WITH buyers AS (
  SELECT u_id, lower(regexp_replace(u_email, '^[\s\p{Z}\x1c-\x1f\x85]+|[\s\p{Z}\x1c-\x1f\x85]+$', '', 'g')) AS email
  FROM users WHERE u_role = 'buyer'),
merged AS (
  SELECT u_id, min(u_id) OVER (PARTITION BY email) AS kept_u_id FROM buyers WHERE email <> ''
  QUALIFY u_id <> kept_u_id)
SELECT u_id AS removed_u_id, kept_u_id,
       (SELECT count(*) FROM shop_orders o WHERE o.u_id = m.u_id) AS orders,
       (SELECT count(*) FROM reviews r WHERE r.u_id = m.u_id) AS reviews,
       (SELECT count(*) FROM custom_requests c WHERE c.u_id = m.u_id) AS requests,
       (SELECT count(*) FROM cart c WHERE c.u_id = m.u_id) AS cart_rows,
       (SELECT count(*) FROM guest_cart g WHERE g.u_id = m.u_id) AS guest_rows
FROM merged m
