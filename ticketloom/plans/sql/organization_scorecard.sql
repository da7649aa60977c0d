SELECT organization_id, count(*) AS tickets, count(DISTINCT requester_id) AS requesters,
    count(*) FILTER (completed) AS completed_tickets,
    count(*) FILTER (status IN ('open', 'pending')) AS backlog_tickets,
    first(tier ORDER BY tier IS NULL, tier_tickets DESC, tier) AS main_tier,
    avg((score = 'good')::INTEGER) FILTER (completed AND score IN ('good', 'bad')) * 100
        AS satisfaction_percentage,
    avg(full_resolution_minutes) FILTER (completed) / 60 AS avg_full_resolution_time,
    max(solved_at) FILTER (completed AND score = 'bad') AS last_bad_solved_at
FROM (SELECT *, count(*) OVER (PARTITION BY organization_id, tier) AS tier_tickets FROM measured)
WHERE organization_id IS NOT NULL GROUP BY organization_id
