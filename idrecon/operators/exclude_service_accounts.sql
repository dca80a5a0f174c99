SELECT * FROM unowned_accounts AS u
WHERE NOT EXISTS (
  SELECT 1 FROM exclusion_patterns AS p WHERE p.scope = 'login' AND contains(lower(u.sam), p.pattern)
)
