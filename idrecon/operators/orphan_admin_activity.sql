SELECT a.admin_sam, a.sam, a.admin_name AS name, a.admin_member_of, d.enabled, d.last_logon,
       CAST(date_diff('day', CAST(d.last_logon AS DATE), DATE '2026-07-01') AS INTEGER) AS days_since_logon
FROM admin_accounts AS a JOIN conformed_directory AS d ON d.sam = a.admin_sam
WHERE d.last_logon >= TIMESTAMP '2026-05-17 00:00:00'
  AND NOT EXISTS (SELECT 1 FROM account_master AS m WHERE m.sam = a.sam)
