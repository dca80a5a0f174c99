SELECT DISTINCT raw, CASE WHEN regexp_full_match(trim(raw, ' ' || chr(9) || chr(160)), '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2}):(\d{2}) (AM|PM)$') THEN try_strptime(trim(raw, ' ' || chr(9) || chr(160)), '%m/%d/%Y %I:%M:%S %p')
         WHEN regexp_full_match(trim(raw, ' ' || chr(9) || chr(160)), '^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$') THEN try_strptime(trim(raw, ' ' || chr(9) || chr(160)), '%Y-%m-%d %H:%M:%S') END AS value FROM (
  SELECT last_logon_date AS raw FROM directory_accounts
  UNION ALL SELECT password_last_set FROM directory_accounts
  UNION ALL SELECT last_bad_password_attempt FROM directory_accounts
  UNION ALL SELECT modified FROM directory_accounts
  UNION ALL SELECT created FROM directory_accounts
) AS t WHERE raw IS NOT NULL
