-- Conformed previous role sheet: one row per distinct raw row, groups as a sorted array.
SELECT
  nullif(lower(trim(name_concat, ' ' || chr(9) || chr(160))), '') AS name,
  nullif(lower(trim(email_address, ' ' || chr(9) || chr(160))), '') AS email,
  nullif(trim(user_name, ' ' || chr(9) || chr(160)), '') AS user_name,
  nullif(trim(title, ' ' || chr(9) || chr(160)), '') AS title,
  nullif(trim(role, ' ' || chr(9) || chr(160)), '') AS role,
  nullif(trim(department, ' ' || chr(9) || chr(160)), '') AS department,
  nullif(trim(office_location, ' ' || chr(9) || chr(160)), '') AS office,
  nullif(trim(ad_groups, ' ' || chr(9) || chr(160)), '') AS member_of,
  nullif(trim(ad_admin_groups, ' ' || chr(9) || chr(160)), '') AS admin_member_of,
  coalesce(list_sort(list_distinct(list_filter(list_transform(string_split(ad_groups, ','), lambda g: nullif(lower(trim(g, ' ' || chr(9) || chr(160))), '')), lambda g: g IS NOT NULL))), CAST([] AS VARCHAR[])) AS groups
FROM (SELECT DISTINCT * FROM role_sheet) AS s
