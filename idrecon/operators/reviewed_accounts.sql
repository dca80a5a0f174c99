SELECT DISTINCT r.name, d.email, d.sam, d.title, d.member_of
FROM conformed_review_decisions AS r JOIN conformed_directory AS d ON d.sam = r.sam
