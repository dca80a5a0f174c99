-- Quarantined directory rows: echoed headers and unreadable timestamp text.
SELECT sam_account_name, 'echoed_header' AS reason, CAST(NULL AS VARCHAR) AS "column", sam_account_name AS raw_value
FROM (SELECT DISTINCT * FROM directory_accounts) AS d WHERE sam_account_name = 'SamAccountName'
UNION ALL
SELECT sam_account_name, 'bad_timestamp', 'last_logon_date', last_logon_date
FROM (SELECT DISTINCT * FROM directory_accounts) AS d
WHERE sam_account_name IS DISTINCT FROM 'SamAccountName' AND nullif(trim(last_logon_date, ' ' || chr(9) || chr(160)), '') IS NOT NULL
  AND (CASE WHEN regexp_full_match(trim(last_logon_date, ' ' || chr(9) || chr(160)), '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2}):(\d{2}) (AM|PM)$') THEN try_strptime(trim(last_logon_date, ' ' || chr(9) || chr(160)), '%m/%d/%Y %I:%M:%S %p')
         WHEN regexp_full_match(trim(last_logon_date, ' ' || chr(9) || chr(160)), '^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$') THEN try_strptime(trim(last_logon_date, ' ' || chr(9) || chr(160)), '%Y-%m-%d %H:%M:%S') END) IS NULL
UNION ALL
SELECT sam_account_name, 'bad_timestamp', 'password_last_set', password_last_set
FROM (SELECT DISTINCT * FROM directory_accounts) AS d
WHERE sam_account_name IS DISTINCT FROM 'SamAccountName' AND nullif(trim(password_last_set, ' ' || chr(9) || chr(160)), '') IS NOT NULL
  AND (CASE WHEN regexp_full_match(trim(password_last_set, ' ' || chr(9) || chr(160)), '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2}):(\d{2}) (AM|PM)$') THEN try_strptime(trim(password_last_set, ' ' || chr(9) || chr(160)), '%m/%d/%Y %I:%M:%S %p')
         WHEN regexp_full_match(trim(password_last_set, ' ' || chr(9) || chr(160)), '^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$') THEN try_strptime(trim(password_last_set, ' ' || chr(9) || chr(160)), '%Y-%m-%d %H:%M:%S') END) IS NULL
UNION ALL
SELECT sam_account_name, 'bad_timestamp', 'last_bad_password_attempt', last_bad_password_attempt
FROM (SELECT DISTINCT * FROM directory_accounts) AS d
WHERE sam_account_name IS DISTINCT FROM 'SamAccountName' AND nullif(trim(last_bad_password_attempt, ' ' || chr(9) || chr(160)), '') IS NOT NULL
  AND (CASE WHEN regexp_full_match(trim(last_bad_password_attempt, ' ' || chr(9) || chr(160)), '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2}):(\d{2}) (AM|PM)$') THEN try_strptime(trim(last_bad_password_attempt, ' ' || chr(9) || chr(160)), '%m/%d/%Y %I:%M:%S %p')
         WHEN regexp_full_match(trim(last_bad_password_attempt, ' ' || chr(9) || chr(160)), '^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$') THEN try_strptime(trim(last_bad_password_attempt, ' ' || chr(9) || chr(160)), '%Y-%m-%d %H:%M:%S') END) IS NULL
UNION ALL
SELECT sam_account_name, 'bad_timestamp', 'modified', modified
FROM (SELECT DISTINCT * FROM directory_accounts) AS d
WHERE sam_account_name IS DISTINCT FROM 'SamAccountName' AND nullif(trim(modified, ' ' || chr(9) || chr(160)), '') IS NOT NULL
  AND (CASE WHEN regexp_full_match(trim(modified, ' ' || chr(9) || chr(160)), '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2}):(\d{2}) (AM|PM)$') THEN try_strptime(trim(modified, ' ' || chr(9) || chr(160)), '%m/%d/%Y %I:%M:%S %p')
         WHEN regexp_full_match(trim(modified, ' ' || chr(9) || chr(160)), '^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$') THEN try_strptime(trim(modified, ' ' || chr(9) || chr(160)), '%Y-%m-%d %H:%M:%S') END) IS NULL
UNION ALL
SELECT sam_account_name, 'bad_timestamp', 'created', created
FROM (SELECT DISTINCT * FROM directory_accounts) AS d
WHERE sam_account_name IS DISTINCT FROM 'SamAccountName' AND nullif(trim(created, ' ' || chr(9) || chr(160)), '') IS NOT NULL
  AND (CASE WHEN regexp_full_match(trim(created, ' ' || chr(9) || chr(160)), '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2}):(\d{2}) (AM|PM)$') THEN try_strptime(trim(created, ' ' || chr(9) || chr(160)), '%m/%d/%Y %I:%M:%S %p')
         WHEN regexp_full_match(trim(created, ' ' || chr(9) || chr(160)), '^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$') THEN try_strptime(trim(created, ' ' || chr(9) || chr(160)), '%Y-%m-%d %H:%M:%S') END) IS NULL
