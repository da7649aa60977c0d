SELECT ticket_id, assignee_id, name,
    row_number() OVER (PARTITION BY assignee_id ORDER BY created_at NULLS LAST, ticket_id)::INTEGER
        AS place,
    status, created_at, tier, count(*) OVER (PARTITION BY assignee_id) AS backlog_tickets
FROM measured WHERE status IN ('open', 'pending') QUALIFY place <= 5
