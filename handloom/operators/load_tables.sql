-- Per stored table: rows read, identical copies dropped, rows of NULL or conflicting keys quarantined.
WITH s AS (
SELECT 'users' AS table_name, v.* FROM (
  SELECT CAST(SUM(copies) AS BIGINT) AS rows_read,
         CAST(COALESCE(SUM(CASE WHEN u_id IS NOT NULL AND variants = 1 THEN copies - 1 ELSE 0 END), 0) AS BIGINT) AS rows_dropped,
         CAST(COALESCE(SUM(CASE WHEN u_id IS NULL OR variants > 1 THEN copies ELSE 0 END), 0) AS BIGINT) AS rows_quarantined
  FROM (SELECT r.u_id, r.copies, COUNT(*) OVER (PARTITION BY r.u_id) AS variants
        FROM (SELECT *, COUNT(*) AS copies FROM users GROUP BY ALL) r) x) v
UNION ALL
SELECT 'seller_profiles' AS table_name, v.* FROM (
  SELECT CAST(SUM(copies) AS BIGINT) AS rows_read,
         CAST(COALESCE(SUM(CASE WHEN sp_id IS NOT NULL AND variants = 1 THEN copies - 1 ELSE 0 END), 0) AS BIGINT) AS rows_dropped,
         CAST(COALESCE(SUM(CASE WHEN sp_id IS NULL OR variants > 1 THEN copies ELSE 0 END), 0) AS BIGINT) AS rows_quarantined
  FROM (SELECT r.sp_id, r.copies, COUNT(*) OVER (PARTITION BY r.sp_id) AS variants
        FROM (SELECT *, COUNT(*) AS copies FROM seller_profiles GROUP BY ALL) r) x) v
UNION ALL
SELECT 'categories' AS table_name, v.* FROM (
  SELECT CAST(SUM(copies) AS BIGINT) AS rows_read,
         CAST(COALESCE(SUM(CASE WHEN c_id IS NOT NULL AND variants = 1 THEN copies - 1 ELSE 0 END), 0) AS BIGINT) AS rows_dropped,
         CAST(COALESCE(SUM(CASE WHEN c_id IS NULL OR variants > 1 THEN copies ELSE 0 END), 0) AS BIGINT) AS rows_quarantined
  FROM (SELECT r.c_id, r.copies, COUNT(*) OVER (PARTITION BY r.c_id) AS variants
        FROM (SELECT *, COUNT(*) AS copies FROM categories GROUP BY ALL) r) x) v
UNION ALL
SELECT 'coupons' AS table_name, v.* FROM (
  SELECT CAST(SUM(copies) AS BIGINT) AS rows_read,
         CAST(COALESCE(SUM(CASE WHEN cp_id IS NOT NULL AND variants = 1 THEN copies - 1 ELSE 0 END), 0) AS BIGINT) AS rows_dropped,
         CAST(COALESCE(SUM(CASE WHEN cp_id IS NULL OR variants > 1 THEN copies ELSE 0 END), 0) AS BIGINT) AS rows_quarantined
  FROM (SELECT r.cp_id, r.copies, COUNT(*) OVER (PARTITION BY r.cp_id) AS variants
        FROM (SELECT *, COUNT(*) AS copies FROM coupons GROUP BY ALL) r) x) v
UNION ALL
SELECT 'products' AS table_name, v.* FROM (
  SELECT CAST(SUM(copies) AS BIGINT) AS rows_read,
         CAST(COALESCE(SUM(CASE WHEN p_id IS NOT NULL AND variants = 1 THEN copies - 1 ELSE 0 END), 0) AS BIGINT) AS rows_dropped,
         CAST(COALESCE(SUM(CASE WHEN p_id IS NULL OR variants > 1 THEN copies ELSE 0 END), 0) AS BIGINT) AS rows_quarantined
  FROM (SELECT r.p_id, r.copies, COUNT(*) OVER (PARTITION BY r.p_id) AS variants
        FROM (SELECT *, COUNT(*) AS copies FROM products GROUP BY ALL) r) x) v
UNION ALL
SELECT 'product_images' AS table_name, v.* FROM (
  SELECT CAST(SUM(copies) AS BIGINT) AS rows_read,
         CAST(COALESCE(SUM(CASE WHEN img_id IS NOT NULL AND variants = 1 THEN copies - 1 ELSE 0 END), 0) AS BIGINT) AS rows_dropped,
         CAST(COALESCE(SUM(CASE WHEN img_id IS NULL OR variants > 1 THEN copies ELSE 0 END), 0) AS BIGINT) AS rows_quarantined
  FROM (SELECT r.img_id, r.copies, COUNT(*) OVER (PARTITION BY r.img_id) AS variants
        FROM (SELECT *, COUNT(*) AS copies FROM product_images GROUP BY ALL) r) x) v
UNION ALL
SELECT 'reviews' AS table_name, v.* FROM (
  SELECT CAST(SUM(copies) AS BIGINT) AS rows_read,
         CAST(COALESCE(SUM(CASE WHEN r_id IS NOT NULL AND variants = 1 THEN copies - 1 ELSE 0 END), 0) AS BIGINT) AS rows_dropped,
         CAST(COALESCE(SUM(CASE WHEN r_id IS NULL OR variants > 1 THEN copies ELSE 0 END), 0) AS BIGINT) AS rows_quarantined
  FROM (SELECT r.r_id, r.copies, COUNT(*) OVER (PARTITION BY r.r_id) AS variants
        FROM (SELECT *, COUNT(*) AS copies FROM reviews GROUP BY ALL) r) x) v
UNION ALL
SELECT 'shop_orders' AS table_name, v.* FROM (
  SELECT CAST(SUM(copies) AS BIGINT) AS rows_read,
         CAST(COALESCE(SUM(CASE WHEN order_id IS NOT NULL AND variants = 1 THEN copies - 1 ELSE 0 END), 0) AS BIGINT) AS rows_dropped,
         CAST(COALESCE(SUM(CASE WHEN order_id IS NULL OR variants > 1 THEN copies ELSE 0 END), 0) AS BIGINT) AS rows_quarantined
  FROM (SELECT r.order_id, r.copies, COUNT(*) OVER (PARTITION BY r.order_id) AS variants
        FROM (SELECT *, COUNT(*) AS copies FROM shop_orders GROUP BY ALL) r) x) v
UNION ALL
SELECT 'order_items' AS table_name, v.* FROM (
  SELECT CAST(SUM(copies) AS BIGINT) AS rows_read,
         CAST(COALESCE(SUM(CASE WHEN oi_id IS NOT NULL AND variants = 1 THEN copies - 1 ELSE 0 END), 0) AS BIGINT) AS rows_dropped,
         CAST(COALESCE(SUM(CASE WHEN oi_id IS NULL OR variants > 1 THEN copies ELSE 0 END), 0) AS BIGINT) AS rows_quarantined
  FROM (SELECT r.oi_id, r.copies, COUNT(*) OVER (PARTITION BY r.oi_id) AS variants
        FROM (SELECT *, COUNT(*) AS copies FROM order_items GROUP BY ALL) r) x) v
UNION ALL
SELECT 'custom_requests' AS table_name, v.* FROM (
  SELECT CAST(SUM(copies) AS BIGINT) AS rows_read,
         CAST(COALESCE(SUM(CASE WHEN cr_id IS NOT NULL AND variants = 1 THEN copies - 1 ELSE 0 END), 0) AS BIGINT) AS rows_dropped,
         CAST(COALESCE(SUM(CASE WHEN cr_id IS NULL OR variants > 1 THEN copies ELSE 0 END), 0) AS BIGINT) AS rows_quarantined
  FROM (SELECT r.cr_id, r.copies, COUNT(*) OVER (PARTITION BY r.cr_id) AS variants
        FROM (SELECT *, COUNT(*) AS copies FROM custom_requests GROUP BY ALL) r) x) v
UNION ALL
SELECT 'cart' AS table_name, v.* FROM (
  SELECT CAST(SUM(copies) AS BIGINT) AS rows_read,
         CAST(COALESCE(SUM(CASE WHEN cart_id IS NOT NULL AND variants = 1 THEN copies - 1 ELSE 0 END), 0) AS BIGINT) AS rows_dropped,
         CAST(COALESCE(SUM(CASE WHEN cart_id IS NULL OR variants > 1 THEN copies ELSE 0 END), 0) AS BIGINT) AS rows_quarantined
  FROM (SELECT r.cart_id, r.copies, COUNT(*) OVER (PARTITION BY r.cart_id) AS variants
        FROM (SELECT *, COUNT(*) AS copies FROM cart GROUP BY ALL) r) x) v
UNION ALL
SELECT 'commands' AS table_name, v.* FROM (
  SELECT CAST(SUM(copies) AS BIGINT) AS rows_read,
         CAST(COALESCE(SUM(CASE WHEN seq IS NOT NULL AND variants = 1 THEN copies - 1 ELSE 0 END), 0) AS BIGINT) AS rows_dropped,
         CAST(COALESCE(SUM(CASE WHEN seq IS NULL OR variants > 1 THEN copies ELSE 0 END), 0) AS BIGINT) AS rows_quarantined
  FROM (SELECT r.seq, r.copies, COUNT(*) OVER (PARTITION BY r.seq) AS variants
        FROM (SELECT *, COUNT(*) AS copies FROM commands GROUP BY ALL) r) x) v
)
SELECT table_name, rows_read, rows_dropped, rows_quarantined,
       rows_read - rows_dropped - rows_quarantined AS rows_kept
FROM s
