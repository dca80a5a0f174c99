WITH people AS (
  SELECT DISTINCT nullif(lower(trim(supervisor, ' ' || chr(9) || chr(160))), '') AS supervisor, name
  FROM conformed_roster WHERE name IS NOT NULL),
logins AS (SELECT name, sam FROM account_master UNION SELECT name, admin_sam FROM admin_owners),
held AS (
  SELECT sam, unnest(CASE WHEN len(groups) = 0 THEN [NULL] ELSE groups END) AS group_name FROM conformed_directory),
listed AS (
  SELECT name, group_name FROM role_sheet_entitlements
  UNION
  SELECT name, nullif(lower(trim(g, ' ' || chr(9) || chr(160))), '')
  FROM (SELECT name, unnest(string_split(admin_member_of, ',')) AS g FROM conformed_role_sheet))
SELECT DISTINCT p.supervisor, p.name, l.sam, h.group_name,
       h.group_name IS NOT NULL AND NOT EXISTS (
         SELECT 1 FROM listed AS b WHERE b.name = p.name AND b.group_name = h.group_name) AS is_new
FROM people AS p JOIN logins AS l ON l.name = p.name JOIN held AS h ON h.sam = l.sam
