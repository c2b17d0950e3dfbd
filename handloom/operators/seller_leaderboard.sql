-- Top three shops by revenue of orders not cancelled in any case (catalog plus custom lines).
WITH counted AS (SELECT order_id FROM shop_orders WHERE order_status IS NOT NULL AND lower(order_status) <> 'cancelled'),
rev AS (
  SELECT seller_id, SUM(amt) AS revenue FROM (
    SELECT p.seller_id, oi.price * oi.quantity AS amt FROM order_items oi JOIN products p ON p.p_id = oi.p_id
    WHERE oi.order_id IN (SELECT order_id FROM counted)
    UNION ALL
    SELECT cr.seller_id, oi.price * oi.quantity FROM order_items oi JOIN custom_requests cr ON cr.cr_id = oi.custom_request_id
    WHERE oi.is_custom = 1 AND oi.order_id IN (SELECT order_id FROM counted)
  ) x GROUP BY seller_id
), shops AS (SELECT u_id AS seller_id, arg_min_null(shop_name, sp_id) AS shop_name FROM seller_profiles GROUP BY u_id),
live AS (SELECT seller_id, COUNT(*) AS n FROM products WHERE lower(p_status) = 'active' GROUP BY seller_id),
r AS (SELECT p.seller_id, SUM(rv.rating) AS s, COUNT(rv.rating) AS n FROM reviews rv JOIN products p ON p.p_id = rv.p_id GROUP BY p.seller_id),
board AS (
  SELECT shops.seller_id, shops.shop_name, CAST(COALESCE(rev.revenue, 0) AS DECIMAL(38,2)) AS revenue,
         CAST(COALESCE(live.n, 0) AS BIGINT) AS live_products, r.s, r.n
  FROM shops LEFT JOIN rev ON rev.seller_id = shops.seller_id LEFT JOIN live ON live.seller_id = shops.seller_id
  LEFT JOIN r ON r.seller_id = shops.seller_id
), ranked AS (SELECT *, ROW_NUMBER() OVER (ORDER BY revenue DESC, seller_id NULLS FIRST) AS rk FROM board)
SELECT CAST(rk AS INTEGER) AS rank, seller_id, shop_name, revenue, live_products,
       CAST(CASE WHEN n > 0 THEN (((s * 10) // n) + CASE WHEN 2 * (s * 10 - ((s * 10) // n) * n) > n
                 OR (2 * (s * 10 - ((s * 10) // n) * n) = n AND ((s * 10) // n) % 2 = 1) THEN 1 ELSE 0 END) / 10.0
            ELSE 0 END AS DECIMAL(3,1)) AS rating
FROM ranked WHERE rk <= 3
