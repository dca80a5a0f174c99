SELECT d.sam, d.last_logon IS NULL AS never_logged_on,
       coalesce(d.last_logon < TIMESTAMP '2026-05-17 00:00:00', false) AS stale_logon,
       coalesce(d.password_last_set < TIMESTAMP '2025-11-18 00:00:00', false) AS stale_password,
       d.password_never_expires, d.password_not_required
FROM (SELECT DISTINCT sam FROM account_master) AS m JOIN conformed_directory AS d ON d.sam = m.sam
