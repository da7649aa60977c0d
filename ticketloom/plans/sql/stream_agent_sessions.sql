SELECT assignee_id, min(updated_at) AS session_start, max(updated_at) AS session_end,
    count(*) AS updates, count(DISTINCT id) AS tickets
FROM (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE)
        OVER (PARTITION BY assignee_id ORDER BY updated_at) AS session_no
    FROM (
        SELECT *, updated_at - lag(updated_at) OVER (PARTITION BY assignee_id ORDER BY updated_at)
            AS pause
        FROM (SELECT DISTINCT assignee_id, id, updated_at FROM ticket_versions)
        WHERE assignee_id IS NOT NULL AND updated_at IS NOT NULL
    )
)
GROUP BY assignee_id, session_no
