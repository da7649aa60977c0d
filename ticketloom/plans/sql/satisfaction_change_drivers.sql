SELECT *,
    (bad_before / nullif(sum(rated_before) OVER (PARTITION BY dimension), 0)
        - bad_after / nullif(sum(rated_after) OVER (PARTITION BY dimension), 0)) * 100
        AS contribution_points
FROM (
    SELECT dimension, segment, count(*) FILTER (NOT later) AS rated_before,
        count(*) FILTER (later) AS rated_after,
        count(*) FILTER (NOT later AND score = 'bad') AS bad_before,
        count(*) FILTER (later AND score = 'bad') AS bad_after
    FROM (
        SELECT score, solved_at >= '2024-01-22' AS later,
            unnest(['assignee_group', 'tier', 'channel', 'priority']) AS dimension,
            unnest([assignee_group, tier, channel, priority]) AS segment
        FROM done
        WHERE score IN ('good', 'bad') AND solved_at::DATE BETWEEN '2024-01-15' AND '2024-01-28'
    )
    GROUP BY ALL
)
