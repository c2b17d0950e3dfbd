-- Users whose e-mail equals, exactly, an e-mail sent in a sign-up command.
WITH c AS (SELECT DISTINCT seq, ts, kind, u_id, CASE WHEN json_valid(payload) THEN payload END AS payload FROM commands),
p AS (SELECT * FROM c WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END AND kind = 'register'),
k AS (SELECT DISTINCT json_extract_string(payload, '$.email') AS key FROM p)
SELECT k.key, u.u_id, u.u_email, u.u_name, u.u_role, u.approval_status
FROM k JOIN users u ON u.u_email = k.key
