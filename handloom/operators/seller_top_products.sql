-- Five best sellers per seller by image-multiplied units, every order status.
WITH img AS (SELECT p_id, arg_min_null(image_url, img_id) AS image_url, COUNT(*) AS n FROM product_images GROUP BY p_id),
per AS (
  SELECT p.seller_id, p.p_id, p.p_name,
         CAST(SUM(oi.quantity) * GREATEST(COALESCE(MAX(img.n), 0), 1) AS BIGINT) AS sold_count,
         CAST(SUM(oi.price * oi.quantity) * GREATEST(COALESCE(MAX(img.n), 0), 1) AS DECIMAL(38,2)) AS revenue,
         MAX(img.image_url) AS image_url
  FROM order_items oi JOIN products p ON p.p_id = oi.p_id
  LEFT JOIN img ON img.p_id = p.p_id
  GROUP BY p.seller_id, p.p_id, p.p_name
), ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY seller_id ORDER BY sold_count DESC NULLS LAST, p_id) AS rank FROM per
)
SELECT seller_id, CAST(rank AS INTEGER) AS rank, p_id, p_name, sold_count, revenue, image_url
FROM ranked WHERE rank <= 5
