-- partial: new product ids are not fixed, so p_id is left out.
-- Sellers' listings with leniently parsed price and stock, and their upload count.
WITH c AS (SELECT DISTINCT seq, ts, kind, u_id, CASE WHEN json_valid(payload) THEN payload END AS payload FROM commands),
p AS (SELECT * FROM c WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END AND kind = 'product_add'),
e AS (
  SELECT p.seq, p.ts, p.u_id, json_extract_string(p.payload, '$.p_name') AS p_name,
         json_extract_string(p.payload, '$.p_description') AS p_description,
         json_extract_string(p.payload, '$.p_price') AS price_t, json_extract_string(p.payload, '$.p_stock') AS stock_t,
         TRY_CAST(json_extract_string(p.payload, '$.c_id') AS BIGINT) AS c_id,
         json_extract_string(p.payload, '$.p_occasion') AS p_occasion,
         len(list_filter(COALESCE(CAST(json_extract(p.payload, '$.files') AS VARCHAR[]), []), lambda x: x IS NOT NULL AND x <> '')) AS image_count
  FROM p JOIN users s ON s.u_id = p.u_id AND s.u_role = 'seller'
), v AS (
  SELECT *,
         CASE WHEN price_t IS NULL THEN 0.00
              WHEN regexp_matches(price_t, '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\s*$')
              THEN round_even(CAST(trim(price_t) AS DECIMAL(38,8)), 2) END AS price,
         CASE WHEN stock_t IS NULL THEN 0
              WHEN regexp_matches(stock_t, '^\s*[+-]?[0-9]+\s*$') THEN CAST(trim(stock_t) AS INTEGER) END AS stock
  FROM e
)
SELECT seq, u_id AS seller_id, p_name, p_description, CAST(price AS DECIMAL(18,2)) AS p_price, stock AS p_stock,
       c_id, p_occasion, 'Pending' AS p_status, ts AS created_at, CAST(image_count AS INTEGER) AS image_count
FROM v WHERE price IS NOT NULL AND stock IS NOT NULL
