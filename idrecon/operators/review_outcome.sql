WITH items AS (
  SELECT DISTINCT 'person_without_login' AS finding, name AS item, name AS key FROM conformed_roster WHERE name IS NOT NULL
  UNION SELECT 'orphan_account', sam, sam FROM (SELECT sam FROM orphan_accounts UNION SELECT sam FROM account_master)
  UNION SELECT 'orphan_admin', admin_sam, sam FROM admin_accounts
), stands AS (
  SELECT finding, item,
    NOT EXISTS (SELECT 1 FROM account_master AS m WHERE CASE finding WHEN 'person_without_login' THEN m.name ELSE m.sam END = i.key) AS before,
    NOT EXISTS (SELECT 1 FROM upsert_master AS m WHERE CASE finding WHEN 'person_without_login' THEN m.name ELSE m.sam END = i.key) AS after
  FROM items AS i
)
SELECT finding, item, CASE WHEN before AND after THEN 'open' WHEN before THEN 'resolved' ELSE 'new' END AS status
FROM stands WHERE before OR after
