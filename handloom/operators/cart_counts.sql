-- Units in each user's saved cart.
SELECT u.u_id, CAST(COALESCE(SUM(c.quantity), 0) AS BIGINT) AS units
FROM users u LEFT JOIN cart c ON c.u_id = u.u_id GROUP BY u.u_id
