WITH findings AS (
  SELECT 'new_hires' AS report, sam FROM new_hires
  UNION ALL SELECT 'title_changes', sam FROM title_changes
  UNION ALL SELECT 'added_entitlements', sam FROM added_entitlements
  UNION ALL SELECT 'stale_logons', sam FROM stale_logons
  UNION ALL SELECT 'stale_passwords', sam FROM stale_passwords
  UNION ALL SELECT 'password_never_expires', sam FROM password_never_expires
), departments AS (
  SELECT DISTINCT sam, department FROM conformed_directory WHERE sam IS NOT NULL
)
SELECT f.report, d.department, count(*) AS findings
FROM findings AS f LEFT JOIN departments AS d ON d.sam = f.sam
GROUP BY f.report, d.department
