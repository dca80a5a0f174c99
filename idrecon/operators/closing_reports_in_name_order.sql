SELECT 'stale_logons' AS report, row_number() OVER (ORDER BY name NULLS LAST, sam NULLS LAST) AS line_number, name, sam FROM stale_logons
UNION ALL
SELECT 'stale_passwords' AS report, row_number() OVER (ORDER BY name NULLS LAST, sam NULLS LAST) AS line_number, name, sam FROM stale_passwords
UNION ALL
SELECT 'password_never_expires' AS report, row_number() OVER (ORDER BY name NULLS LAST, sam NULLS LAST) AS line_number, name, sam FROM password_never_expires
UNION ALL
SELECT 'upsert_master' AS report, row_number() OVER (ORDER BY name NULLS LAST, sam NULLS LAST) AS line_number, name, sam FROM upsert_master
UNION ALL
SELECT 'next_baseline' AS report, row_number() OVER (ORDER BY name NULLS LAST, sam NULLS LAST) AS line_number, name, sam FROM next_baseline
