-- One row per role-sheet row and group it listed.
SELECT name, email, user_name, nullif(lower(trim(title, ' ' || chr(9) || chr(160))), '') AS title, unnest(groups) AS group_name
FROM conformed_role_sheet
