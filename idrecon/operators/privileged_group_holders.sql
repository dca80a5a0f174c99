WITH privileged AS (
  SELECT DISTINCT unnest(coalesce(list_sort(list_distinct(list_filter(list_transform(string_split(admin_member_of, ','), lambda g: nullif(lower(trim(g, ' ' || chr(9) || chr(160))), '')), lambda g: g IS NOT NULL))), CAST([] AS VARCHAR[]))) AS group_name
  FROM conformed_role_sheet
), held AS (
  SELECT DISTINCT sam, name, email, unnest(groups) AS group_name FROM conformed_directory WHERE sam IS NOT NULL
), owners AS (
  SELECT DISTINCT sam AS owner_sam, name AS owner_name FROM account_master WHERE sam IS NOT NULL AND name IS NOT NULL
)
SELECT h.sam, h.name, h.email, h.group_name, contains(h.sam, 'a-') AS admin_login, o.owner_name
FROM held AS h
LEFT JOIN owners AS o ON o.owner_sam = replace(h.sam, 'a-', '')
WHERE h.group_name IN (SELECT group_name FROM privileged)
