SELECT id AS assignee_id, name FROM newest_users
