SELECT seq, id, updated_at, status, assignee_id
FROM ticket_versions WHERE updated_at IS NULL OR epoch(updated_at) >= 1705276800
