SELECT seq, id, updated_at, status, assignee_id
FROM newest_tickets WHERE status IS DISTINCT FROM 'deleted'
