WITH leavers AS (
  SELECT DISTINCT name, email, user_name FROM conformed_role_sheet AS s
  WHERE NOT EXISTS (SELECT 1 FROM conformed_roster AS r WHERE r.name = s.name)
    AND NOT EXISTS (SELECT 1 FROM resolve_roster AS r WHERE r.email = s.email)
    AND NOT EXISTS (SELECT 1 FROM account_master AS m WHERE m.sam = s.user_name))
SELECT DISTINCT l.name, d.sam, contains(d.sam, 'a-') AS is_admin, CAST(len(d.groups) AS INTEGER) AS group_count, d.last_logon
FROM leavers AS l JOIN conformed_directory AS d
  ON d.sam = l.user_name OR replace(d.sam, 'a-', '') = l.user_name OR d.email = l.email
WHERE d.enabled
