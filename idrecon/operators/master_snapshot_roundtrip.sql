SELECT * FROM account_master
