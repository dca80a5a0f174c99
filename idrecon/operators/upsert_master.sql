SELECT DISTINCT * FROM (
  SELECT name, email, sam, title, member_of FROM account_master AS m
  WHERE NOT EXISTS (SELECT 1 FROM reviewed_accounts AS r WHERE r.name = m.name)
  UNION ALL
  SELECT name, email, sam, title, member_of FROM reviewed_accounts
) AS u
