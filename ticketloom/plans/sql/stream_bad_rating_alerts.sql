SELECT t.id AS ticket_id, t.updated_at AS rated_at, assignee_id, name, tier
FROM ticket_versions t
JOIN ticket_values USING (seq)
LEFT JOIN newest_users u ON u.id = assignee_id
WHERE score = 'bad'
QUALIFY row_number() OVER (PARTITION BY t.id ORDER BY t.updated_at NULLS LAST, t.seq) = 1
