SELECT ticket_id, updated_at, metric_id, metric_updated_at, solved_at, replies FROM facts
