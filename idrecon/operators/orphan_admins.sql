SELECT admin_sam, admin_name AS name, admin_member_of FROM admin_accounts AS a
WHERE NOT EXISTS (SELECT 1 FROM account_master AS m WHERE m.sam = a.sam)
