-- Conformed directory accounts: echoed headers dropped, one row per distinct raw row.
SELECT
  sam_account_name AS sam,
  nullif(lower(trim(concat_ws(' ', given_name, surname), ' ' || chr(9) || chr(160))), '') AS name,
  nullif(trim(display_name, ' ' || chr(9) || chr(160)), '') AS display_name,
  nullif(lower(trim(email_address, ' ' || chr(9) || chr(160))), '') AS email,
  nullif(trim(title, ' ' || chr(9) || chr(160)), '') AS title,
  nullif(trim(department, ' ' || chr(9) || chr(160)), '') AS department,
  nullif(trim(office, ' ' || chr(9) || chr(160)), '') AS office,
  nullif(trim(member_of, ' ' || chr(9) || chr(160)), '') AS member_of,
  coalesce(list_sort(list_distinct(list_filter(list_transform(string_split(member_of, ','), lambda g: nullif(lower(trim(g, ' ' || chr(9) || chr(160))), '')), lambda g: g IS NOT NULL))), CAST([] AS VARCHAR[])) AS groups,
  coalesce(nullif(lower(trim(enabled, ' ' || chr(9) || chr(160))), '') = 'true', false) AS enabled,
  CASE WHEN regexp_full_match(trim(last_logon_date, ' ' || chr(9) || chr(160)), '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2}):(\d{2}) (AM|PM)$') THEN try_strptime(trim(last_logon_date, ' ' || chr(9) || chr(160)), '%m/%d/%Y %I:%M:%S %p')
         WHEN regexp_full_match(trim(last_logon_date, ' ' || chr(9) || chr(160)), '^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$') THEN try_strptime(trim(last_logon_date, ' ' || chr(9) || chr(160)), '%Y-%m-%d %H:%M:%S') END AS last_logon,
  CASE WHEN regexp_full_match(trim(password_last_set, ' ' || chr(9) || chr(160)), '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2}):(\d{2}) (AM|PM)$') THEN try_strptime(trim(password_last_set, ' ' || chr(9) || chr(160)), '%m/%d/%Y %I:%M:%S %p')
         WHEN regexp_full_match(trim(password_last_set, ' ' || chr(9) || chr(160)), '^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$') THEN try_strptime(trim(password_last_set, ' ' || chr(9) || chr(160)), '%Y-%m-%d %H:%M:%S') END AS password_last_set,
  CASE WHEN regexp_full_match(trim(last_bad_password_attempt, ' ' || chr(9) || chr(160)), '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2}):(\d{2}) (AM|PM)$') THEN try_strptime(trim(last_bad_password_attempt, ' ' || chr(9) || chr(160)), '%m/%d/%Y %I:%M:%S %p')
         WHEN regexp_full_match(trim(last_bad_password_attempt, ' ' || chr(9) || chr(160)), '^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$') THEN try_strptime(trim(last_bad_password_attempt, ' ' || chr(9) || chr(160)), '%Y-%m-%d %H:%M:%S') END AS last_bad_password,
  CASE WHEN regexp_full_match(trim(modified, ' ' || chr(9) || chr(160)), '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2}):(\d{2}) (AM|PM)$') THEN try_strptime(trim(modified, ' ' || chr(9) || chr(160)), '%m/%d/%Y %I:%M:%S %p')
         WHEN regexp_full_match(trim(modified, ' ' || chr(9) || chr(160)), '^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$') THEN try_strptime(trim(modified, ' ' || chr(9) || chr(160)), '%Y-%m-%d %H:%M:%S') END AS modified,
  CASE WHEN regexp_full_match(trim(created, ' ' || chr(9) || chr(160)), '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2}):(\d{2}) (AM|PM)$') THEN try_strptime(trim(created, ' ' || chr(9) || chr(160)), '%m/%d/%Y %I:%M:%S %p')
         WHEN regexp_full_match(trim(created, ' ' || chr(9) || chr(160)), '^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$') THEN try_strptime(trim(created, ' ' || chr(9) || chr(160)), '%Y-%m-%d %H:%M:%S') END AS created,
  coalesce(nullif(lower(trim(password_never_expires, ' ' || chr(9) || chr(160))), '') = 'true', false) AS password_never_expires,
  coalesce(nullif(lower(trim(password_not_required, ' ' || chr(9) || chr(160))), '') = 'true', false) AS password_not_required
FROM (SELECT DISTINCT * FROM directory_accounts WHERE sam_account_name IS DISTINCT FROM 'SamAccountName') AS d
