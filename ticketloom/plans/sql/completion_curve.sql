SELECT *, product(1 - completed_tickets / at_risk) OVER (PARTITION BY tier ORDER BY age_days)
    AS unfinished_share
FROM (
    SELECT tier, age_days,
        sum(count(*)) OVER (PARTITION BY tier ORDER BY age_days DESC)::BIGINT AS at_risk,
        count(*) FILTER (completed) AS completed_tickets,
        count(*) FILTER (NOT completed) AS censored_tickets
    FROM (
        SELECT tier, completed, floor(
            epoch(if(completed, solved_at, TIMESTAMP '2024-02-01') - created_at) / 86400
        )::INTEGER AS age_days
        FROM measured
    )
    WHERE age_days >= 0 GROUP BY tier, age_days
)
