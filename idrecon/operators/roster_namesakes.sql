SELECT name, count(*) AS people
FROM (SELECT DISTINCT name, email FROM conformed_roster WHERE name IS NOT NULL) AS r
GROUP BY name HAVING count(*) >= 2
