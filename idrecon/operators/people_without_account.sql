SELECT DISTINCT name, email FROM link_accounts WHERE sam IS NULL
