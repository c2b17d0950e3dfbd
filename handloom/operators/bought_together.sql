WITH held AS (
  SELECT DISTINCT order_id, p_id FROM order_items
  WHERE order_id IS NOT NULL AND p_id IN (SELECT p_id FROM products)),
counts AS (SELECT p_id, count(*) AS n FROM held GROUP BY p_id),
pairs AS (
  SELECT x.p_id, y.p_id AS other_p_id, count(*) AS shared_orders
  FROM held x JOIN held y ON x.order_id = y.order_id AND x.p_id <> y.p_id GROUP BY ALL),
tied AS (
  SELECT p.*, shared_orders / (a.n + b.n - shared_orders) AS strength
  FROM pairs p JOIN counts a ON a.p_id = p.p_id JOIN counts b ON b.p_id = p.other_p_id)
SELECT p_id, row_number() OVER (PARTITION BY p_id ORDER BY strength DESC, other_p_id) AS rank,
       other_p_id, shared_orders, strength
FROM tied QUALIFY rank <= 4
