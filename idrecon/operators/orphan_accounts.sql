SELECT name, sam, display_name, email, title, member_of FROM exclude_service_accounts AS e
WHERE NOT EXISTS (SELECT 1 FROM contractor_accounts AS a WHERE a.email = e.email)
