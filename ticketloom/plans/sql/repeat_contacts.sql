SELECT name, count(*) AS solved_tickets, count(*) FILTER (repeated) AS repeated_tickets,
    count(*) FILTER (replies = 1) AS one_touch_tickets,
    count(*) FILTER (replies = 1 AND NOT repeated) / count(*) * 100 AS first_contact_percentage
FROM (
    SELECT name, replies, EXISTS (
        SELECT 1 FROM facts f
        WHERE f.requester_id = d.requester_id AND f.ticket_id <> d.ticket_id
            AND f.created_at > d.solved_at AND f.created_at <= d.solved_at + INTERVAL 7 DAY
    ) AS repeated
    FROM done d WHERE solved_at IS NOT NULL AND requester_id IS NOT NULL AND name IS NOT NULL
)
GROUP BY name
