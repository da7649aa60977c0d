SELECT ticket_id, name, assignee_group FROM measured
