SELECT name, email, sam, EXISTS (SELECT 1 FROM conformed_role_sheet AS s WHERE s.name = p.name) AS in_baseline
FROM review_population AS p
