SELECT name, email FROM unmatched_people AS u
WHERE NOT EXISTS (SELECT 1 FROM recover_emails AS x WHERE x.name = u.name)
