SELECT sam, last_bad_password, last_logon, password_last_set, password_never_expires, password_not_required,
       modified
FROM conformed_directory AS d
WHERE password_not_required AND EXISTS (SELECT 1 FROM account_master AS m WHERE m.sam = d.sam)
