SELECT backlog_date, group_id, count(*) FILTER (status = 'open') AS open_tickets,
    count(*) FILTER (status = 'pending') AS pending_tickets, count(*) AS backlog_tickets
FROM (
    SELECT midnight::DATE AS backlog_date, group_id, status
    FROM generate_series(DATE '2023-10-02', DATE '2024-01-31', INTERVAL 1 DAY) days(midnight)
    JOIN timeline ON updated_at < midnight + INTERVAL 1 DAY
    QUALIFY row_number() OVER (PARTITION BY midnight, ticket_id ORDER BY updated_at DESC) = 1
)
WHERE status IN ('open', 'pending') GROUP BY ALL
