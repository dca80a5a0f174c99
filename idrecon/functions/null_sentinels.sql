SELECT
  CASE WHEN sam_account_name = 'NaN' OR nullif(trim(sam_account_name, ' ' || chr(9) || chr(160)), '') IS NULL THEN NULL ELSE sam_account_name END AS sam,
  CASE WHEN nullif(lower(trim(email_address, ' ' || chr(9) || chr(160))), '') = 'nan' THEN NULL ELSE nullif(lower(trim(email_address, ' ' || chr(9) || chr(160))), '') END AS email
FROM (SELECT DISTINCT * FROM directory_accounts WHERE sam_account_name IS DISTINCT FROM 'SamAccountName') AS d
