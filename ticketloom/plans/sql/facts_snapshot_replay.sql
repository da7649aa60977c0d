WITH replayed AS (
    SELECT * EXCLUDE (report_end) FROM quality WHERE report_end = '2024-01-17 12:30:00'
)
SELECT g.*, q.* EXCLUDE (section, label, solved_tickets)
FROM (
    SELECT 'group' AS section, assignee_group AS label,
        count(*) FILTER (completed) AS solved_tickets,
        count(*) FILTER (status IN ('open', 'pending')) AS backlog_tickets,
        count(*) FILTER (status = 'open') AS open_tickets,
        count(*) FILTER (status = 'pending') AS pending_tickets
    FROM measured
    WHERE NOT completed OR solved_at BETWEEN '2024-01-10 12:30:00' AND '2024-01-17 12:30:00'
    GROUP BY assignee_group
) g
LEFT JOIN replayed q ON q.section = g.section AND q.label = g.label
UNION ALL BY NAME
SELECT * FROM replayed WHERE section = 'agent'
