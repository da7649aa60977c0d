SELECT DISTINCT t.seq AS ticket_seq, m.seq AS metric_seq, t.id AS ticket_id, t.updated_at,
    m.replies, m.reply_minutes / 60 AS reply_hours
FROM ticket_versions t
LEFT JOIN metric_values m ON m.ticket_id = t.id
    AND m.updated_at BETWEEN t.updated_at AND t.updated_at + INTERVAL 5 MINUTE
WHERE t.status = 'solved' AND t.updated_at IS NOT NULL
