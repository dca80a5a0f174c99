-- The conformed account table as report text.
SELECT sam, name, display_name, email, title, department, office, member_of,
       CAST(enabled AS VARCHAR) AS enabled,
       strftime(last_logon, '%Y-%m-%d %H:%M:%S') AS last_logon,
       strftime(password_last_set, '%Y-%m-%d %H:%M:%S') AS password_last_set,
       strftime(last_bad_password, '%Y-%m-%d %H:%M:%S') AS last_bad_password,
       strftime(modified, '%Y-%m-%d %H:%M:%S') AS modified,
       strftime(created, '%Y-%m-%d %H:%M:%S') AS created,
       CAST(password_never_expires AS VARCHAR) AS password_never_expires,
       CAST(password_not_required AS VARCHAR) AS password_not_required
FROM conformed_directory
