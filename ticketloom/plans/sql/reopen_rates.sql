SELECT assignee_id, count(*) AS solves, count(reopened_at) AS reopened,
    count(reopened_at) / count(*) * 100 AS reopen_percentage,
    avg(epoch(reopened_at - updated_at)) / 3600 AS avg_hours_to_reopen
FROM (
    SELECT *, status IN ('solved', 'closed') AS completed,
        min(if(completed, NULL, updated_at)) OVER (PARTITION BY ticket_id ORDER BY updated_at DESC)
            AS reopened_at
    FROM timeline WHERE status IN ('solved', 'closed', 'new', 'open', 'pending', 'hold')
    QUALIFY completed
        AND NOT lag(completed, 1, false) OVER (PARTITION BY ticket_id ORDER BY updated_at)
)
GROUP BY assignee_id
