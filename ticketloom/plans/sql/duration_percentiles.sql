SELECT assignee_group, tier, duration, len(sorted) AS tickets,
    sorted[(tickets * 50 + 99) // 100] AS p50_hours,
    sorted[(tickets * 90 + 99) // 100] AS p90_hours,
    sorted[(tickets * 99 + 99) // 100] AS p99_hours,
    sorted[tickets] AS max_hours
FROM (
    SELECT assignee_group, tier, duration, list(amount / 60 ORDER BY amount) AS sorted
    FROM (
        SELECT assignee_group, tier,
            unnest(['reply', 'first_resolution', 'full_resolution', 'agent_wait', 'requester_wait'])
                AS duration,
            unnest([reply_minutes, first_resolution_minutes, full_resolution_minutes,
                agent_wait_minutes, requester_wait_minutes]) AS amount
        FROM done
    )
    WHERE amount IS NOT NULL GROUP BY ALL
)
