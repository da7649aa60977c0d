SELECT ticket_id, updated_at, status, assignee_id, name, metric_id, metric_updated_at, solved_at,
    replies
FROM facts WHERE updated_at IS NULL OR updated_at >= '2024-01-15'
