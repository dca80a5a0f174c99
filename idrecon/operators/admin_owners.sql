SELECT m.name, a.admin_name, m.sam, a.admin_sam, m.email, a.admin_email, m.title, m.member_of, a.admin_member_of
FROM account_master AS m JOIN admin_accounts AS a ON a.sam = m.sam
