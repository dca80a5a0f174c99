SELECT name, email, sam, title, group_name FROM entitlements AS e
WHERE NOT EXISTS (SELECT 1 FROM role_sheet_entitlements AS b WHERE b.name = e.name AND b.group_name = e.group_name)
  AND NOT EXISTS (SELECT 1 FROM new_hires AS h WHERE h.name = e.name)
