SELECT name, email, sam, title, member_of FROM link_accounts AS l
WHERE NOT EXISTS (SELECT 1 FROM unmatched_people AS u WHERE u.name = l.name)
