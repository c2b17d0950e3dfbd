-- Sellers' decisions on their own requests: status of the last one, price and time of the
-- last accept.
WITH c AS (SELECT DISTINCT seq, ts, kind, u_id, CASE WHEN json_valid(payload) THEN payload END AS payload FROM commands),
p AS (SELECT * FROM c WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END),
d AS (
  SELECT p.seq, r.cr_id, json_extract_string(p.payload, '$.action') AS action,
         CAST(CAST(json_extract_string(p.payload, '$.final_price') AS DECIMAL(38,8)) AS DECIMAL(18,2)) AS fp,
         json_extract_string(p.payload, '$.delivery_time') AS dt
  FROM p JOIN users s ON s.u_id = p.u_id AND s.u_role = 'seller'
  JOIN custom_requests r ON r.cr_id = TRY_CAST(json_extract_string(p.payload, '$.cr_id') AS BIGINT)
                        AND r.seller_id = p.u_id
  WHERE p.kind = 'request_decision'
),
last AS (SELECT cr_id, arg_max(action, seq) AS action FROM d GROUP BY cr_id),
acc AS (SELECT cr_id, arg_max_null(fp, seq) AS fp, arg_max_null(dt, seq) AS dt
        FROM d WHERE action = 'accept' GROUP BY cr_id)
SELECT r.cr_id,
       CASE WHEN last.action IS NULL THEN r.status WHEN last.action = 'accept' THEN 'accepted'
            ELSE 'rejected' END AS status,
       CASE WHEN acc.cr_id IS NOT NULL THEN acc.fp ELSE r.final_price END AS final_price,
       CASE WHEN acc.cr_id IS NOT NULL THEN acc.dt ELSE r.delivery_time END AS delivery_time
FROM custom_requests r LEFT JOIN last ON last.cr_id = r.cr_id LEFT JOIN acc ON acc.cr_id = r.cr_id
