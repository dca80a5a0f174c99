SELECT m.name, a.sam, m.email, m.title, a.last_logon, CAST(date_diff('day', CAST(a.last_logon AS DATE), DATE '2026-07-01') AS INTEGER) AS days_since_logon
FROM active_accounts AS a JOIN account_master AS m ON m.sam = a.sam
WHERE a.last_logon < TIMESTAMP '2026-05-17 00:00:00'
