SELECT DISTINCT title, name, email FROM conformed_contractors AS c
WHERE NOT EXISTS (SELECT 1 FROM contractor_accounts AS a WHERE a.email = c.email)
