-- Pairs toggled an odd number of times (accepted toggles only), listed per buyer.
WITH c AS (SELECT DISTINCT seq, ts, kind, u_id, CASE WHEN json_valid(payload) THEN payload END AS payload FROM commands),
p AS (SELECT * FROM c WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END),
t AS (SELECT u_id, TRY_CAST(json_extract_string(payload, '$.p_id') AS BIGINT) AS pid
      FROM p WHERE kind = 'wishlist_toggle' AND u_id IS NOT NULL),
pairs AS (SELECT u_id, pid, count(*) AS n FROM t WHERE pid IS NOT NULL AND pid <> 0 GROUP BY u_id, pid)
SELECT u_id, list_sort(list(pid)) AS p_ids FROM pairs WHERE n % 2 = 1 GROUP BY u_id
