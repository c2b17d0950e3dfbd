-- Four latest reviews per product seller, by known users of existing products.
WITH r AS (
  SELECT p.seller_id, rv.r_id, rv.rating, rv.comment, rv.created_at, u.u_name AS reviewer_name, p.p_name AS product_name,
         ROW_NUMBER() OVER (PARTITION BY p.seller_id ORDER BY rv.created_at DESC NULLS LAST, rv.r_id) AS rk
  FROM reviews rv JOIN users u ON u.u_id = rv.u_id JOIN products p ON p.p_id = rv.p_id
)
SELECT seller_id, CAST(rk AS INTEGER) AS rank, r_id, rating, comment, created_at, reviewer_name, product_name
FROM r WHERE rk <= 4
