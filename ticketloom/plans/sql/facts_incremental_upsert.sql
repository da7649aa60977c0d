SELECT ticket_id, updated_at, status, assignee_id, name, metric_id, metric_updated_at, solved_at,
    replies
FROM facts
