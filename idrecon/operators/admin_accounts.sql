SELECT sam AS admin_sam, replace(sam, 'a-', '') AS sam, name AS admin_name, email AS admin_email,
       member_of AS admin_member_of
FROM conformed_directory AS d
WHERE contains(sam, 'a-')
  AND (name IS NULL OR NOT EXISTS (
    SELECT 1 FROM exclusion_patterns AS p WHERE p.scope = 'admin_name' AND contains(d.name, p.pattern)))
