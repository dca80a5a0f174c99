SELECT name, email, sam, title, member_of FROM link_accounts WHERE sam IS NOT NULL
