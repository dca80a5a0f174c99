SELECT DISTINCT name, sam FROM conformed_review_decisions AS r
WHERE NOT EXISTS (SELECT 1 FROM conformed_directory AS d WHERE d.sam = r.sam)
