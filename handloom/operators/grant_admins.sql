-- Distinct e-mails of admins' grant commands: users matched exactly, or one created.
WITH c AS (SELECT DISTINCT seq, ts, kind, u_id, CASE WHEN json_valid(payload) THEN payload END AS payload FROM commands),
p AS (SELECT * FROM c WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END AND kind = 'admin_grant'),
g AS (SELECT DISTINCT json_extract_string(p.payload, '$.email') AS u_email
      FROM p JOIN users s ON s.u_id = p.u_id AND s.u_role = 'admin'
      WHERE json_extract_string(p.payload, '$.email') IS NOT NULL)
SELECT g.u_email, CAST(COUNT(u.u_id) AS BIGINT) AS matched_users, COUNT(u.u_id) = 0 AS created
FROM g LEFT JOIN users u ON u.u_email = g.u_email GROUP BY g.u_email
