SELECT date_trunc('hour', updated_at) AS hour_start, status, count(*) AS updates,
    min(updated_at) AS first_at, max(updated_at) AS last_at
FROM (SELECT DISTINCT id, updated_at, status FROM ticket_versions WHERE updated_at IS NOT NULL)
GROUP BY ALL
