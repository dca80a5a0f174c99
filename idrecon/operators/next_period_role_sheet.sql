SELECT DISTINCT name AS name_concat, email AS email_address, sam AS user_name, title, member_of AS ad_groups
FROM upsert_master
