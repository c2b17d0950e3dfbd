WITH sold AS (
  SELECT i.p_id, sum(i.quantity) AS units_sold FROM order_items i JOIN shop_orders o USING (order_id)
  WHERE CAST(o.created_at AS date) BETWEEN DATE '2026-12-02' AND DATE '2026-12-31'
    AND coalesce(lower(o.order_status), '') <> 'cancelled'
  GROUP BY i.p_id HAVING sum(i.quantity) > 0),
pictures AS (SELECT p_id, arg_min(coalesce(image_url, ''), img_id) AS url FROM product_images GROUP BY p_id)
SELECT p.seller_id, p.p_id, p.p_name, p.p_stock, s.units_sold,
       p.p_stock * 30.0 / s.units_sold AS days_left,
       CASE WHEN coalesce(url, '') = '' THEN 'static/uploads/products/default.png'
            WHEN starts_with(url, 'static/') OR starts_with(url, 'http') THEN url
            ELSE 'static/uploads/products/' || url END AS image_url
FROM products p JOIN sold s USING (p_id) LEFT JOIN pictures USING (p_id)
