SELECT name, count(DISTINCT sam) AS account_count, list_sort(array_agg(DISTINCT sam)) AS sams
FROM account_master WHERE name IS NOT NULL
GROUP BY name HAVING count(DISTINCT sam) >= 2
