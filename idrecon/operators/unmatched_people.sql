SELECT DISTINCT name, email FROM conformed_roster AS r
WHERE NOT EXISTS (SELECT 1 FROM conformed_directory AS d WHERE d.email = r.email)
