-- Sign-ups in seq order: stripped fields, lower-cased e-mail; incomplete forms and e-mails in
-- use (stored, or taken by an earlier accepted sign-up) are refused.
WITH c AS (SELECT DISTINCT seq, ts, kind, u_id, CASE WHEN json_valid(payload) THEN payload END AS payload FROM commands),
p AS (SELECT * FROM c WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END AND kind = 'register'),
f AS (
  SELECT seq, ts,
         regexp_replace(json_extract_string(payload, '$.first_name'), '^[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]+|[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]+$', '', 'g') AS fn,
         COALESCE(regexp_replace(json_extract_string(payload, '$.last_name'), '^[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]+|[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]+$', '', 'g'), '') AS ln,
         lower(regexp_replace(json_extract_string(payload, '$.email'), '^[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]+|[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]+$', '', 'g')) AS email,
         COALESCE(json_extract_string(payload, '$.seller_form') = 'true', false) AS seller_form,
         regexp_replace(json_extract_string(payload, '$.role'), '^[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]+|[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]+$', '', 'g') AS role,
         regexp_replace(json_extract_string(payload, '$.shop_name'), '^[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]+|[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]+$', '', 'g') AS shop,
         regexp_replace(json_extract_string(payload, '$.address'), '^[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]+|[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]+$', '', 'g') AS addr
  FROM p
), valid AS (
  SELECT * FROM f WHERE COALESCE(fn, '') <> '' AND COALESCE(email, '') <> ''
                    AND NOT (seller_form AND COALESCE(addr, '') = '')
                    AND email NOT IN (SELECT u_email FROM users WHERE u_email IS NOT NULL)
), won AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY email ORDER BY seq) AS k FROM valid
), acc AS (
  SELECT seq, ts, email, fn || ' ' || ln AS u_name,
         CASE WHEN seller_form THEN 'seller' ELSE COALESCE(role, 'buyer') END AS u_role, shop
  FROM won WHERE k = 1
)
SELECT seq, email AS u_email, u_name, u_role,
       CASE WHEN u_role = 'buyer' THEN 'Approved' ELSE 'Pending' END AS approval_status,
       CASE WHEN u_role = 'seller' THEN CASE WHEN COALESCE(shop, '') = '' THEN u_name || '''s Shop' ELSE shop END END AS shop_name,
       ts AS created_at
FROM acc
