SELECT email, count(DISTINCT sam) AS account_count FROM conformed_directory
WHERE email IS NOT NULL GROUP BY email HAVING count(DISTINCT sam) >= 2
