SELECT group_name, count(DISTINCT sam) AS accounts
FROM (SELECT sam, unnest(groups) AS group_name FROM conformed_directory) AS h
GROUP BY group_name
