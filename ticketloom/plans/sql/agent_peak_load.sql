WITH held AS (
    SELECT assignee_id, updated_at AS began,
        lead(updated_at) OVER (PARTITION BY ticket_id ORDER BY updated_at) AS ended
    FROM timeline QUALIFY status IN ('open', 'pending') AND assignee_id IS NOT NULL
)
SELECT assignee_id, max(level)::BIGINT AS peak_tickets,
    first(moment ORDER BY level DESC, moment) AS peak_at,
    arg_max(level, moment)::BIGINT AS final_tickets
FROM (
    SELECT assignee_id, moment, sum(step) OVER (PARTITION BY assignee_id ORDER BY moment) AS level
    FROM (
        SELECT assignee_id, began AS moment, 1 AS step FROM held
        UNION ALL SELECT assignee_id, ended, -1 FROM held WHERE ended IS NOT NULL
    )
)
GROUP BY assignee_id
