SELECT name, sam, display_name, email, title, member_of FROM conformed_directory AS d
WHERE EXISTS (SELECT 1 FROM conformed_contractors AS c WHERE c.email = d.email)
