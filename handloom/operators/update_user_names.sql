-- The latest complete name edit of an existing user.
WITH c AS (SELECT DISTINCT seq, ts, kind, u_id, CASE WHEN json_valid(payload) THEN payload END AS payload FROM commands),
p AS (SELECT * FROM c WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END AND kind = 'name_update'),
e AS (
  SELECT seq, u_id,
         regexp_replace(json_extract_string(payload, '$.u_name'), '^[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]+|[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]+$', '', 'g') AS n,
         regexp_replace(json_extract_string(payload, '$.first_name'), '^[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]+|[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]+$', '', 'g') AS f,
         regexp_replace(json_extract_string(payload, '$.last_name'), '^[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]+|[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]+$', '', 'g') AS l
  FROM p WHERE u_id IN (SELECT u_id FROM users)
), ok AS (SELECT * FROM e WHERE COALESCE(n, '') <> '' AND COALESCE(f, '') <> '' AND COALESCE(l, '') <> ''),
last AS (SELECT u_id, arg_max(n, seq) AS n, arg_max(f, seq) AS f, arg_max(l, seq) AS l FROM ok GROUP BY u_id)
SELECT u.u_id, COALESCE(last.n, u.u_name) AS u_name,
       CASE WHEN last.u_id IS NULL THEN u.first_name ELSE last.f END AS first_name,
       CASE WHEN last.u_id IS NULL THEN u.last_name ELSE last.l END AS last_name
FROM users u LEFT JOIN last ON last.u_id = u.u_id
