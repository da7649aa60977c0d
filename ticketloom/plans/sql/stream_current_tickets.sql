SELECT id AS ticket_id, seq, updated_at, status, assignee_id, group_id
FROM newest_tickets WHERE status IS DISTINCT FROM 'deleted'
