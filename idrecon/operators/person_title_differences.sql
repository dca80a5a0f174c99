SELECT DISTINCT p.name, p.sam, p.email, nullif(lower(trim(s.title, ' ' || chr(9) || chr(160))), '') AS former_title, nullif(lower(trim(p.title, ' ' || chr(9) || chr(160))), '') AS new_title
FROM review_population AS p JOIN conformed_role_sheet AS s ON s.name = p.name
WHERE nullif(lower(trim(s.title, ' ' || chr(9) || chr(160))), '') IS NOT NULL AND nullif(lower(trim(p.title, ' ' || chr(9) || chr(160))), '') IS NOT NULL AND nullif(lower(trim(s.title, ' ' || chr(9) || chr(160))), '') <> nullif(lower(trim(p.title, ' ' || chr(9) || chr(160))), '')
