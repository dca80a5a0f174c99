SELECT DISTINCT u.name, u.sam, u.email, nullif(lower(trim(s.title, ' ' || chr(9) || chr(160))), '') AS former_title, u.title AS new_title, u.member_of
FROM unknown_titles AS u JOIN conformed_role_sheet AS s ON s.name = u.name
WHERE NOT EXISTS (SELECT 1 FROM new_hires AS h WHERE h.name = u.name)
