SELECT ticket_id, assignee_id, name FROM facts
