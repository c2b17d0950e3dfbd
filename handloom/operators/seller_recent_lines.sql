-- Each seller's ten latest lines (product owner and request owner both count).
WITH shop AS (SELECT u_id, arg_min_null(shop_name, sp_id) AS shop_name FROM seller_profiles WHERE u_id IS NOT NULL GROUP BY u_id),
l AS (
  SELECT oi.*, o.created_at, o.order_status, o.seller_id AS header_seller, u.u_name AS buyer_name,
         p.p_id AS pid, p.seller_id AS pseller, p.p_name, cr.cr_id AS crid, cr.seller_id AS rseller
  FROM order_items oi JOIN shop_orders o ON o.order_id = oi.order_id JOIN users u ON u.u_id = o.u_id
  LEFT JOIN products p ON p.p_id = oi.p_id LEFT JOIN custom_requests cr ON cr.cr_id = oi.custom_request_id
), owned AS (
  SELECT pseller AS seller_id, * FROM l WHERE pid IS NOT NULL AND pseller IS NOT NULL
  UNION
  SELECT rseller AS seller_id, * FROM l WHERE crid IS NOT NULL AND rseller IS NOT NULL
), ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY seller_id ORDER BY created_at DESC NULLS LAST, oi_id) AS rk FROM owned
)
SELECT seller_id, CAST(rk AS INTEGER) AS rank, oi_id, order_id, buyer_name,
       COALESCE(p_name, product_name) AS display_name, quantity,
       CAST(price * quantity AS DECIMAL(29,2)) AS amount, order_status, created_at,
       shop.shop_name AS header_shop, is_custom
FROM ranked LEFT JOIN shop ON shop.u_id = ranked.header_seller WHERE rk <= 10
