SELECT DISTINCT name, sam, email, nullif(lower(trim(title, ' ' || chr(9) || chr(160))), '') AS title, member_of FROM review_population AS p
WHERE NOT EXISTS (SELECT 1 FROM conformed_role_sheet AS s WHERE s.name = p.name)
