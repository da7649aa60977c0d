SELECT *,
    rank() OVER (PARTITION BY month_start, group_id ORDER BY solved_tickets DESC)::INTEGER AS place,
    solved_tickets / sum(solved_tickets) OVER (PARTITION BY month_start, group_id) * 100
        AS share_percentage
FROM (
    SELECT date_trunc('month', solved_at)::DATE AS month_start, group_id, name,
        count(*) AS solved_tickets
    FROM done WHERE solved_at IS NOT NULL AND group_id IS NOT NULL AND name <> 'Bot' GROUP BY ALL
)
QUALIFY place <= 3
