SELECT DISTINCT h.name, m.sam, h.last_name, h.first_name, h.title AS hr_title, m.title AS ad_title,
       h.email AS hr_email, m.email AS ad_email, h.supervisor, h.department, h.functional_area, h.office
FROM conformed_roster AS h JOIN upsert_master AS m ON m.name = h.name
