SELECT from_id, to_id, giver.name AS from_name, taker.name AS to_name, count(*) AS handoffs,
    count(DISTINCT ticket_id) AS tickets
FROM (
    SELECT ticket_id, assignee_id AS to_id,
        lag(assignee_id) OVER (PARTITION BY ticket_id ORDER BY updated_at) AS from_id
    FROM timeline WHERE assignee_id IS NOT NULL
)
LEFT JOIN newest_users giver ON giver.id = from_id
LEFT JOIN newest_users taker ON taker.id = to_id
WHERE from_id <> to_id GROUP BY ALL
