WITH gained AS (
  SELECT d.department, e.group_name, count(DISTINCT e.name) AS n
  FROM added_entitlements AS e JOIN conformed_directory AS d ON d.sam = e.sam WHERE e.name IS NOT NULL GROUP BY ALL),
lost AS (
  SELECT s.department, s.group_name, count(DISTINCT s.name) AS n
  FROM (SELECT name, department, unnest(groups) AS group_name FROM conformed_role_sheet) AS s
  JOIN removed_entitlements AS r ON r.name = s.name AND r.group_name = s.group_name GROUP BY ALL),
able AS (
  SELECT d.department, count(DISTINCT p.name) AS n
  FROM review_population AS p JOIN conformed_directory AS d ON d.sam = p.sam
  WHERE NOT EXISTS (SELECT 1 FROM new_hires AS h WHERE h.name = p.name) GROUP BY ALL)
SELECT k.department, k.group_name, coalesce(g.n, 0) AS added, coalesce(l.n, 0) AS removed, coalesce(a.n, 0) AS people
FROM (SELECT department, group_name FROM gained UNION SELECT department, group_name FROM lost) AS k
LEFT JOIN gained AS g ON g.department IS NOT DISTINCT FROM k.department AND g.group_name = k.group_name
LEFT JOIN lost AS l ON l.department IS NOT DISTINCT FROM k.department AND l.group_name = k.group_name
LEFT JOIN able AS a ON a.department IS NOT DISTINCT FROM k.department
