-- Conformed HR roster: one row per distinct raw row.
SELECT
  nullif(lower(trim(concat_ws(' ', first_name, last_name), ' ' || chr(9) || chr(160))), '') AS name,
  nullif(lower(trim(email_address, ' ' || chr(9) || chr(160))), '') AS email,
  nullif(trim(first_name, ' ' || chr(9) || chr(160)), '') AS first_name,
  nullif(trim(last_name, ' ' || chr(9) || chr(160)), '') AS last_name,
  nullif(trim(title, ' ' || chr(9) || chr(160)), '') AS title,
  nullif(trim(direct_supervisor, ' ' || chr(9) || chr(160)), '') AS supervisor,
  nullif(trim(department, ' ' || chr(9) || chr(160)), '') AS department,
  nullif(trim(job_functional_area, ' ' || chr(9) || chr(160)), '') AS functional_area,
  nullif(trim(office_location, ' ' || chr(9) || chr(160)), '') AS office
FROM (SELECT DISTINCT * FROM roster) AS r
