WITH weekly AS (
    SELECT assignee_group, date_trunc('week', solved_at)::DATE AS week_start,
        count(*) AS solved_tickets, avg(happy) * 100 AS satisfaction_percentage,
        avg(one_touch) * 100 AS one_touch_percentage,
        avg(reply_minutes) / 60 AS avg_first_reply_time
    FROM done WHERE solved_at IS NOT NULL GROUP BY ALL
)
SELECT w.*, w.solved_tickets - coalesce(p.solved_tickets, 0) AS solved_change,
    p.satisfaction_percentage AS previous_satisfaction,
    sum(w.solved_tickets) OVER (PARTITION BY w.assignee_group ORDER BY w.week_start)::BIGINT
        AS solved_to_date
FROM weekly w
LEFT JOIN weekly p ON p.assignee_group = w.assignee_group AND p.week_start = w.week_start - 7
