-- Conformed review decisions.
SELECT
  nullif(lower(trim(name, ' ' || chr(9) || chr(160))), '') AS name,
  nullif(trim(sam_account_name, ' ' || chr(9) || chr(160)), '') AS sam,
  nullif(lower(trim(email_hr, ' ' || chr(9) || chr(160))), '') AS email_hr,
  nullif(lower(trim(email_baseline, ' ' || chr(9) || chr(160))), '') AS email_resolved,
  nullif(trim(title, ' ' || chr(9) || chr(160)), '') AS title,
  nullif(trim(member_of, ' ' || chr(9) || chr(160)), '') AS member_of
FROM (SELECT DISTINCT * FROM review_decisions) AS r
