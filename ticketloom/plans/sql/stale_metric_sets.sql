SELECT ticket_id, completed_at, m.id AS metric_id, m.updated_at AS metric_updated_at,
    epoch(completed_at - m.updated_at) / 3600 AS hours_behind
FROM (
    SELECT ticket_id, min(updated_at) AS completed_at FROM timeline t
    WHERE status IN ('solved', 'closed') AND NOT EXISTS (
        SELECT 1 FROM timeline later
        WHERE later.ticket_id = t.ticket_id AND later.updated_at > t.updated_at
            AND later.status IN ('new', 'open', 'pending', 'hold', 'deleted')
    )
    GROUP BY ticket_id
)
JOIN newest_metric_sets m USING (ticket_id)
WHERE m.updated_at < completed_at
    AND ticket_id IN (SELECT id FROM newest_tickets WHERE status IN ('solved', 'closed'))
