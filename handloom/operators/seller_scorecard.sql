-- Per shop owner present in users: products, orders holding them, exact mean rating, reviews, requests.
WITH owners AS (SELECT DISTINCT sp.u_id AS seller_id FROM seller_profiles sp JOIN users u ON u.u_id = sp.u_id),
r AS (SELECT p.seller_id, SUM(rv.rating) AS s, COUNT(rv.rating) AS n, COUNT(*) AS c
      FROM reviews rv JOIN products p ON p.p_id = rv.p_id GROUP BY p.seller_id),
q AS (SELECT seller_id, c, CASE WHEN n > 0 THEN (s * 10) // n END AS q10,
             CASE WHEN n > 0 THEN s * 10 - ((s * 10) // n) * n END AS rem, n FROM r)
SELECT o.seller_id,
       CAST((SELECT COUNT(*) FROM products p WHERE p.seller_id = o.seller_id) AS BIGINT) AS product_count,
       CAST((SELECT COUNT(DISTINCT oi.order_id) FROM order_items oi JOIN products p ON p.p_id = oi.p_id
             WHERE p.seller_id = o.seller_id) AS BIGINT) AS orders_completed,
       CAST(CASE WHEN q.n > 0 THEN (q.q10 + CASE WHEN 2 * q.rem > q.n OR (2 * q.rem = q.n AND q.q10 % 2 = 1) THEN 1 ELSE 0 END) / 10.0
                 ELSE 0 END AS DECIMAL(3,1)) AS avg_rating,
       CAST(COALESCE(q.c, 0) AS BIGINT) AS review_count,
       CAST((SELECT COUNT(*) FROM custom_requests cr WHERE cr.seller_id = o.seller_id) AS BIGINT) AS request_count,
       'Yes' AS accepts_custom
FROM owners o LEFT JOIN q ON q.seller_id = o.seller_id
