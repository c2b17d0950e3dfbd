-- Present wishlist pairs of existing products with price, image and shop, latest wish first.
WITH c AS (SELECT DISTINCT seq, ts, kind, u_id, CASE WHEN json_valid(payload) THEN payload END AS payload FROM commands),
p AS (SELECT * FROM c WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END AND kind = 'wishlist_toggle' AND u_id IS NOT NULL),
t AS (SELECT seq, ts, u_id, TRY_CAST(json_extract_string(payload, '$.p_id') AS BIGINT) AS p_id FROM p),
w AS (SELECT u_id, p_id, arg_max(ts, seq) AS wished_at FROM t WHERE p_id IS NOT NULL AND p_id <> 0
      GROUP BY u_id, p_id HAVING COUNT(*) % 2 = 1),
img AS (SELECT p_id, arg_min_null(image_url, img_id) AS image_url FROM product_images GROUP BY p_id),
shop AS (SELECT u_id, arg_min_null(shop_name, sp_id) AS shop_name FROM seller_profiles WHERE u_id IS NOT NULL GROUP BY u_id)
SELECT w.u_id, w.p_id, pr.p_name, pr.p_price, img.image_url, shop.shop_name, w.wished_at,
       CAST(ROW_NUMBER() OVER (PARTITION BY w.u_id ORDER BY w.wished_at DESC NULLS LAST, w.p_id) AS INTEGER) AS rank
FROM w JOIN products pr ON pr.p_id = w.p_id LEFT JOIN img ON img.p_id = w.p_id
LEFT JOIN shop ON shop.u_id = pr.seller_id
