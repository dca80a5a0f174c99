SELECT DISTINCT name, email, sam, nullif(lower(trim(title, ' ' || chr(9) || chr(160))), '') AS title, group_name
FROM (SELECT name, email, sam, title, unnest(coalesce(list_sort(list_distinct(list_filter(list_transform(string_split(member_of, ','), lambda g: nullif(lower(trim(g, ' ' || chr(9) || chr(160))), '')), lambda g: g IS NOT NULL))), CAST([] AS VARCHAR[]))) AS group_name FROM review_population) AS p
