SELECT * FROM conformed_role_sheet
