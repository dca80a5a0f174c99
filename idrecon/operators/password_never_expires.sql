SELECT m.name, a.sam, m.email, m.title, a.password_never_expires, a.password_last_set,
       CAST(date_diff('day', CAST(a.password_last_set AS DATE), DATE '2026-07-01') AS INTEGER) AS days_since_password_change
FROM active_accounts AS a JOIN account_master AS m ON m.sam = a.sam
WHERE a.password_never_expires
