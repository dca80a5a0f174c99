WITH findings AS (
  SELECT sam, 'leavers_with_access' AS finding FROM leavers_with_access
  UNION SELECT sam, 'orphan_accounts' FROM orphan_accounts
  UNION SELECT admin_sam, 'orphan_admins' FROM orphan_admins
  UNION SELECT admin_sam, 'stale_admin_accounts' FROM stale_admin_accounts
  UNION SELECT sam, 'disabled_accounts_with_groups' FROM disabled_accounts_with_groups
  UNION SELECT sam, 'contractor_stale_logons' FROM contractor_stale_logons
  UNION SELECT sam, 'stale_logons' FROM stale_logons
  UNION SELECT sam, 'stale_passwords' FROM stale_passwords
  UNION SELECT sam, 'password_never_expires' FROM password_never_expires
  UNION SELECT sam, 'password_not_required' FROM password_not_required
), logins AS (
  SELECT sam, list_sort(list(finding)) AS findings FROM findings WHERE sam IS NOT NULL GROUP BY sam
), owners AS (
  SELECT sam, name FROM account_master WHERE name IS NOT NULL
  UNION
  SELECT a.admin_sam, m.name FROM admin_accounts AS a JOIN account_master AS m ON m.sam = a.sam WHERE m.name IS NOT NULL
), listed AS (
  SELECT sam, list_sort(list(name)) AS owners FROM owners GROUP BY sam
)
SELECT l.sam, l.findings, coalesce(o.owners, []) AS owners, d.enabled, d.last_logon
FROM logins AS l LEFT JOIN listed AS o ON o.sam = l.sam
JOIN (SELECT DISTINCT sam, enabled, last_logon FROM conformed_directory) AS d ON d.sam = l.sam
