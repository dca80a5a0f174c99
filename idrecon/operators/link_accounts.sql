SELECT r.name, r.email, d.sam, d.title, d.member_of
FROM resolve_roster AS r LEFT JOIN conformed_directory AS d ON d.email = r.email
