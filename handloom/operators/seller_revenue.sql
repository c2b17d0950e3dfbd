-- Catalog and custom revenue per seller account, exact and case-folded status rules.
WITH f AS (SELECT * FROM (VALUES (false), (true)) t(fold_case)),
counted AS (
  SELECT f.fold_case, o.order_id FROM shop_orders o CROSS JOIN f
  WHERE o.order_status IS NOT NULL
    AND CASE WHEN f.fold_case THEN lower(o.order_status) <> 'cancelled' ELSE o.order_status <> 'cancelled' END
), cat AS (
  SELECT counted.fold_case, p.seller_id, SUM(oi.price * oi.quantity) AS amt
  FROM order_items oi JOIN products p ON p.p_id = oi.p_id JOIN counted ON counted.order_id = oi.order_id
  GROUP BY 1, 2
), cus AS (
  SELECT counted.fold_case, cr.seller_id, SUM(oi.price * oi.quantity) AS amt
  FROM order_items oi JOIN custom_requests cr ON cr.cr_id = oi.custom_request_id
  JOIN counted ON counted.order_id = oi.order_id WHERE oi.is_custom = 1
  GROUP BY 1, 2
), sellers AS (
  SELECT f.fold_case, u.u_id AS seller_id FROM users u CROSS JOIN f
  WHERE CASE WHEN f.fold_case THEN lower(u.u_role) = 'seller' ELSE u.u_role = 'seller' END
)
SELECT s.fold_case, s.seller_id,
       CAST(COALESCE(cat.amt, 0) AS DECIMAL(38,2)) AS catalog_revenue,
       CAST(COALESCE(cus.amt, 0) AS DECIMAL(38,2)) AS custom_revenue,
       CAST(COALESCE(cat.amt, 0) + COALESCE(cus.amt, 0) AS DECIMAL(38,2)) AS revenue
FROM sellers s LEFT JOIN cat ON cat.fold_case = s.fold_case AND cat.seller_id = s.seller_id
LEFT JOIN cus ON cus.fold_case = s.fold_case AND cus.seller_id = s.seller_id
