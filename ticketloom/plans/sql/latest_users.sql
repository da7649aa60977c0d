SELECT * FROM newest_users
