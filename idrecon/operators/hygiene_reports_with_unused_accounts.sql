WITH owned AS (
  SELECT m.name, d.sam, m.email, m.title, d.last_logon, d.password_last_set, d.password_never_expires,
         CAST(date_diff('day', CAST(d.last_logon AS DATE), DATE '2026-07-01') AS INTEGER) AS logon_days,
         CAST(date_diff('day', CAST(d.password_last_set AS DATE), DATE '2026-07-01') AS INTEGER) AS password_days
  FROM conformed_directory AS d JOIN account_master AS m ON m.sam = d.sam)
SELECT 'stale_logons' AS report, name, sam, email, title, last_logon IS NULL AS never_logged_on, logon_days AS days
FROM owned WHERE last_logon IS NULL OR last_logon < TIMESTAMP '2026-05-17 00:00:00'
UNION ALL
SELECT 'stale_passwords', name, sam, email, title, last_logon IS NULL, password_days
FROM owned WHERE password_last_set < TIMESTAMP '2025-11-18 00:00:00'
UNION ALL
SELECT 'password_never_expires', name, sam, email, title, last_logon IS NULL, password_days
FROM owned WHERE password_never_expires
