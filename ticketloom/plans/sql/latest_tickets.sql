SELECT * FROM newest_tickets
