WITH candidates AS (
  SELECT u.name, s.email, 0 AS priority
  FROM (SELECT DISTINCT name FROM unmatched_people WHERE name IS NOT NULL) AS u
  JOIN conformed_role_sheet AS s ON s.name = u.name
  WHERE s.email IS NOT NULL
  UNION ALL
  SELECT u.name, u.email, 1 AS priority FROM unmatched_people AS u
  WHERE EXISTS (SELECT 1 FROM conformed_role_sheet AS s WHERE s.email = u.email)
), ranked AS (
  SELECT name, email, row_number() OVER (PARTITION BY email ORDER BY name ASC NULLS LAST, priority) AS rn
  FROM candidates
)
SELECT name, email FROM ranked WHERE rn = 1 AND suffix(email, '@staff.example')
