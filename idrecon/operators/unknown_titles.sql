SELECT DISTINCT name, email, sam, nullif(lower(trim(p.title, ' ' || chr(9) || chr(160))), '') AS title, member_of FROM review_population AS p
WHERE nullif(lower(trim(p.title, ' ' || chr(9) || chr(160))), '') IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM conformed_role_sheet AS s WHERE nullif(lower(trim(s.title, ' ' || chr(9) || chr(160))), '') = nullif(lower(trim(p.title, ' ' || chr(9) || chr(160))), ''))
