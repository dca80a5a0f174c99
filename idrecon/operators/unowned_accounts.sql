SELECT sam, name, display_name, email, title, member_of, enabled FROM conformed_directory AS d
WHERE email IS NOT NULL AND NOT EXISTS (SELECT 1 FROM resolve_roster AS r WHERE r.email = d.email)
