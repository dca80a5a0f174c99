SELECT sam, email, title, last_logon, password_last_set, password_never_expires, password_not_required
FROM conformed_directory AS d
WHERE last_logon IS NOT NULL AND EXISTS (SELECT 1 FROM account_master AS m WHERE m.sam = d.sam)
