SELECT DISTINCT u.name, u.email AS email_hr, m.email AS email_resolved, m.sam, m.title, m.member_of
FROM unmatched_people AS u LEFT JOIN account_master AS m ON m.name = u.name
