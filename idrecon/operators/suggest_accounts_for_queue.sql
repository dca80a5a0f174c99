WITH people AS (SELECT DISTINCT name, email_hr FROM review_queue WHERE sam IS NULL),
accounts AS (
  SELECT DISTINCT sam, name AS account_name, email AS account_email FROM conformed_directory AS d
  WHERE NOT contains(sam, 'a-') AND NOT EXISTS (SELECT 1 FROM account_master AS m WHERE m.sam = d.sam)),
pairs AS (
  SELECT *,
    coalesce(regexp_replace(name, '[ \t\x{00A0}]+', ' ', 'g') = regexp_replace(account_name, '[ \t\x{00A0}]+', ' ', 'g'),
             false) AS same_name,
    levenshtein(split_part(email_hr, '@', 1), split_part(account_email, '@', 1)) AS distance
  FROM people, accounts)
SELECT name, email_hr, sam, account_name, account_email, same_name,
       CAST(CASE WHEN distance <= 1 THEN distance END AS INTEGER) AS mailbox_distance
FROM pairs WHERE same_name OR distance <= 1
