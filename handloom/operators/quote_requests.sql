-- The custom-order rate card applied to every stored request.
WITH rates AS (
  SELECT * FROM (VALUES ('Crochet Toy', 800), ('Amigurumi Doll', 1200), ('Other Custom Item', 1500)) t(n, b)
  UNION ALL
  SELECT trim(c_name), CASE trim(c_name) WHEN 'Home & Living' THEN 1000 WHEN 'Bags & Totes' THEN 1200
                                WHEN 'Apparel & Wear' THEN 1500 ELSE 800 END
  FROM categories WHERE trim(c_name) NOT IN ('Crochet Toy', 'Amigurumi Doll', 'Other Custom Item')
                    AND COALESCE(trim(c_name), '') <> ''
),
r AS (
  SELECT cr.cr_id, cr.quantity, rates.b,
         CASE trim(cr.product_size) WHEN 'Medium' THEN 350 WHEN 'Large' THEN 700 ELSE 0 END AS size,
         CASE trim(cr.color_complexity) WHEN 'Multi-color' THEN 250 ELSE 0 END AS pattern,
         (SELECT COALESCE(SUM(CASE a WHEN 'Embroidery' THEN 150 WHEN 'Gift Wrap' THEN 100 ELSE 0 END), 0)
          FROM (SELECT DISTINCT trim(x) AS a FROM unnest(string_split(COALESCE(cr.personalization_details, ''), ',')) u(x))) AS addons
  FROM custom_requests cr LEFT JOIN (SELECT DISTINCT n, b FROM rates) rates ON rates.n = trim(cr.product_type)
)
SELECT cr_id,
       CAST(CASE WHEN b IS NULL THEN 0 ELSE b + size + pattern + addons END AS DECIMAL(18,2)) AS unit_price,
       CAST(CASE WHEN b IS NULL THEN 0 ELSE b + size + pattern + addons END * COALESCE(quantity, 1) AS DECIMAL(38,2)) AS estimate,
       b IS NOT NULL AS priced
FROM r
