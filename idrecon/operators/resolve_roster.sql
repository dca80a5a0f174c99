SELECT name, email FROM (SELECT DISTINCT name, email FROM conformed_roster) AS r
WHERE NOT EXISTS (SELECT 1 FROM recover_emails AS x WHERE x.name = r.name)
UNION ALL
SELECT name, email FROM recover_emails
