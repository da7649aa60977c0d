WITH runs AS (
    SELECT * FROM timeline WHERE status IS NOT NULL
    QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY ticket_id ORDER BY updated_at)
)
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT ticket_id) AS tickets,
    count(*) / sum(count(*)) OVER (PARTITION BY from_status) * 100 AS share_percentage,
    avg(elapsed) / 3600 AS avg_hours
FROM (
    SELECT ticket_id, status AS from_status, lead(status) OVER ticket AS to_status,
        epoch(lead(updated_at) OVER ticket - updated_at) AS elapsed
    FROM runs WINDOW ticket AS (PARTITION BY ticket_id ORDER BY updated_at)
)
WHERE to_status IS NOT NULL GROUP BY from_status, to_status
