SELECT sam, name, email, last_logon, CAST(date_diff('day', CAST(last_logon AS DATE), DATE '2026-07-01') AS INTEGER) AS days_since_logon
FROM conformed_directory AS d
WHERE EXISTS (SELECT 1 FROM conformed_contractors AS c WHERE c.email = d.email)
  AND (last_logon IS NULL OR last_logon < TIMESTAMP '2026-05-17 00:00:00')
