-- Conformed contractor list.
SELECT nullif(lower(trim(name, ' ' || chr(9) || chr(160))), '') AS name, nullif(lower(trim(email, ' ' || chr(9) || chr(160))), '') AS email, nullif(trim(title, ' ' || chr(9) || chr(160)), '') AS title
FROM (SELECT DISTINCT * FROM contractors) AS c
