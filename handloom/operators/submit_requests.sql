-- partial: new request ids are not fixed, so cr_id is left out.
-- Every request_submit becomes a pending request with its fields as sent.
WITH c AS (SELECT DISTINCT seq, ts, kind, u_id, CASE WHEN json_valid(payload) THEN payload END AS payload FROM commands),
p AS (SELECT * FROM c WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END AND kind = 'request_submit' AND u_id IS NOT NULL)
SELECT seq, u_id, TRY_CAST(json_extract_string(payload, '$.seller_id') AS BIGINT) AS seller_id,
       json_extract_string(payload, '$.product_type') AS product_type,
       json_extract_string(payload, '$.product_size') AS product_size,
       json_extract_string(payload, '$.color_complexity') AS color_complexity,
       COALESCE(array_to_string(CAST(json_extract(payload, '$.addons') AS VARCHAR[]), ', '), '') AS personalization_details,
       json_extract_string(payload, '$.urgency') AS urgency,
       COALESCE(TRY_CAST(json_extract_string(payload, '$.quantity') AS INTEGER), 1) AS quantity,
       CAST(TRY_CAST(json_extract_string(payload, '$.estimated_price') AS DECIMAL(38,8)) AS DECIMAL(18,2)) AS estimated_price,
       COALESCE(regexp_replace(json_extract_string(payload, '$.custom_message'), '^[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]+|[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]+$', '', 'g'), '') AS custom_message,
       'pending' AS status, ts AS created_at
FROM p
