SELECT DISTINCT name, email, user_name, title, group_name FROM role_sheet_entitlements AS b
WHERE EXISTS (SELECT 1 FROM review_population AS p WHERE p.name = b.name)
  AND NOT EXISTS (SELECT 1 FROM entitlements AS e WHERE e.name = b.name AND e.group_name = b.group_name)
