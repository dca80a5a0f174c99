WITH held AS (
  SELECT * FROM entitlements WHERE title IS NOT NULL AND sam IS NOT NULL
), peers AS (
  SELECT title, count(DISTINCT sam) AS peers FROM held GROUP BY title
), holders AS (
  SELECT title, group_name, count(DISTINCT sam) AS holders FROM held GROUP BY title, group_name
)
SELECT DISTINCT h.sam, h.name, h.title, h.group_name, k.holders, p.peers, k.holders / p.peers AS share
FROM held AS h
JOIN peers AS p ON p.title = h.title
JOIN holders AS k ON k.title = h.title AND k.group_name = h.group_name
WHERE p.peers >= 20 AND k.holders / p.peers < 0.05
