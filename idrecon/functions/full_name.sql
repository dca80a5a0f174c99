SELECT DISTINCT first_name, last_name, nullif(lower(trim(concat_ws(' ', first_name, last_name), ' ' || chr(9) || chr(160))), '') AS name FROM roster
