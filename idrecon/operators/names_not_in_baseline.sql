SELECT DISTINCT name, email FROM conformed_roster AS r
WHERE NOT EXISTS (SELECT 1 FROM conformed_role_sheet AS s WHERE s.name = r.name)
