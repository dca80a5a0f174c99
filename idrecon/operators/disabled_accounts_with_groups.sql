SELECT sam, name, email, CAST(len(groups) AS INTEGER) AS group_count FROM conformed_directory
WHERE NOT enabled AND len(groups) > 0
