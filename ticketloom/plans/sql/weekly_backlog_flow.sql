WITH steps AS (
    SELECT date_trunc('week', updated_at)::DATE AS week_start, status, group_id,
        lag(status) OVER ticket AS old_status, lag(group_id) OVER ticket AS old_group_id
    FROM timeline WINDOW ticket AS (PARTITION BY ticket_id ORDER BY updated_at)
),
bookings AS (
    SELECT week_start, sign, group_id,
        CASE WHEN other_status IN ('open', 'pending') THEN 'backlog'
            WHEN other_status IN ('solved', 'closed') THEN 'completed' ELSE 'other' END AS other
    FROM (
        SELECT week_start, 1 AS sign, status, group_id, old_status AS other_status,
            old_group_id AS other_group_id
        FROM steps
        UNION ALL SELECT week_start, -1, old_status, old_group_id, status, group_id FROM steps
    )
    WHERE status IN ('open', 'pending')
        AND (other <> 'backlog' OR group_id IS DISTINCT FROM other_group_id)
)
SELECT group_id, week_start,
    count(*) FILTER (sign = 1 AND other = 'other') AS opened,
    count(*) FILTER (sign = 1 AND other = 'completed') AS reopened,
    count(*) FILTER (sign = 1 AND other = 'backlog') AS moved_in,
    count(*) FILTER (sign = -1 AND other = 'completed') AS completed,
    count(*) FILTER (sign = -1 AND other = 'other') AS set_aside,
    count(*) FILTER (sign = -1 AND other = 'backlog') AS moved_out,
    sum(sum(sign)) OVER (PARTITION BY group_id ORDER BY week_start)::BIGINT AS backlog_tickets
FROM bookings GROUP BY group_id, week_start
