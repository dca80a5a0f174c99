SELECT a.admin_sam, a.admin_name, d.last_logon, CAST(date_diff('day', CAST(d.last_logon AS DATE), DATE '2026-07-01') AS INTEGER) AS days_since_logon
FROM admin_accounts AS a JOIN conformed_directory AS d ON d.sam = a.admin_sam
WHERE d.last_logon IS NULL OR d.last_logon < TIMESTAMP '2026-05-17 00:00:00'
