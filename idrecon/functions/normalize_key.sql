SELECT DISTINCT raw, nullif(lower(trim(raw, ' ' || chr(9) || chr(160))), '') AS key FROM (
  SELECT email_address AS raw FROM roster
  UNION ALL SELECT email_address FROM directory_accounts
  UNION ALL SELECT email_address FROM role_sheet
  UNION ALL SELECT email FROM contractors
) AS e WHERE raw IS NOT NULL
