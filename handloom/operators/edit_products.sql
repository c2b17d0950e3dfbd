-- The owner's latest accepted edit overwrites six fields; price and stock parsed leniently.
WITH c AS (SELECT DISTINCT seq, ts, kind, u_id, CASE WHEN json_valid(payload) THEN payload END AS payload FROM commands),
p AS (SELECT * FROM c WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END AND kind = 'product_edit'),
e AS (
  SELECT p.seq, pr.p_id, json_extract_string(p.payload, '$.p_name') AS p_name,
         json_extract_string(p.payload, '$.p_price') AS price_t, json_extract_string(p.payload, '$.p_stock') AS stock_t,
         json_extract_string(p.payload, '$.p_description') AS p_description,
         TRY_CAST(json_extract_string(p.payload, '$.c_id') AS BIGINT) AS c_id,
         json_extract_string(p.payload, '$.p_occasion') AS p_occasion
  FROM p JOIN products pr ON pr.p_id = TRY_CAST(json_extract_string(p.payload, '$.p_id') AS BIGINT)
  JOIN users s ON s.u_id = p.u_id AND s.u_role = 'seller' AND pr.seller_id = p.u_id
), v AS (
  SELECT *,
         CASE WHEN price_t IS NULL THEN 0.00
              WHEN regexp_matches(price_t, '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\s*$')
              THEN round_even(CAST(trim(price_t) AS DECIMAL(38,8)), 2) END AS price,
         CASE WHEN stock_t IS NULL THEN 0
              WHEN regexp_matches(stock_t, '^\s*[+-]?[0-9]+\s*$') THEN CAST(trim(stock_t) AS INTEGER) END AS stock
  FROM e
), ok AS (SELECT * FROM v WHERE price IS NOT NULL AND stock IS NOT NULL),
last AS (SELECT p_id, arg_max(seq, seq) AS seq FROM ok GROUP BY p_id)
SELECT pr.p_id,
       CASE WHEN last.p_id IS NULL THEN pr.p_name ELSE ok.p_name END AS p_name,
       CAST(CASE WHEN last.p_id IS NULL THEN pr.p_price ELSE ok.price END AS DECIMAL(18,2)) AS p_price,
       CASE WHEN last.p_id IS NULL THEN pr.p_stock ELSE ok.stock END AS p_stock,
       CASE WHEN last.p_id IS NULL THEN pr.p_description ELSE ok.p_description END AS p_description,
       CASE WHEN last.p_id IS NULL THEN pr.c_id ELSE ok.c_id END AS c_id,
       CASE WHEN last.p_id IS NULL THEN pr.p_occasion ELSE ok.p_occasion END AS p_occasion
FROM products pr LEFT JOIN last ON last.p_id = pr.p_id LEFT JOIN ok ON ok.seq = last.seq
