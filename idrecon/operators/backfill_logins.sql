SELECT DISTINCT s.role, p.name, p.email, s.user_name AS sam, s.title, s.department, s.office
FROM people_without_account AS p JOIN conformed_role_sheet AS s ON s.email = p.email
