SELECT group_id,
    CASE WHEN age IS NULL THEN 'unknown' WHEN age < 1 THEN 'under_1' WHEN age < 7 THEN 'under_7'
        WHEN age < 30 THEN 'under_30' ELSE '30_plus' END AS age_band,
    count(*) AS backlog_tickets, count(*) FILTER (status = 'open') AS open_tickets,
    count(*) FILTER (status = 'pending') AS pending_tickets,
    count(*) FILTER (assignee_id IS NULL) AS unassigned_tickets, avg(age) AS avg_age_days
FROM (SELECT *, epoch(TIMESTAMP '2024-02-01' - created_at) / 86400 AS age FROM facts)
WHERE status IN ('open', 'pending') GROUP BY ALL
