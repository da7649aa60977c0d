WITH spans AS (
    SELECT ticket_id, status, updated_at AS began,
        lead(updated_at, 1, TIMESTAMP '2024-02-01')
            OVER (PARTITION BY ticket_id ORDER BY updated_at) AS ended
    FROM timeline WHERE updated_at < '2024-02-01'
)
SELECT ticket_id,
    sum(if(status = 'new', elapsed, 0)) / 3600 AS new_hours,
    sum(if(status = 'open', elapsed, 0)) / 3600 AS open_hours,
    sum(if(status = 'pending', elapsed, 0)) / 3600 AS pending_hours,
    sum(if(status = 'hold', elapsed, 0)) / 3600 AS hold_hours,
    sum(if(status IN ('new', 'open', 'hold'), worked, 0)) / 3600 AS requester_wait_business_hours,
    sum(if(status = 'pending', worked, 0)) / 3600 AS agent_wait_business_hours
FROM (
    SELECT ticket_id, status,
        epoch(least(ended, midnight + INTERVAL 1 DAY) - greatest(began, midnight)) AS elapsed,
        if(isodow(midnight) > 5, 0, greatest(0, epoch(
            least(ended, midnight + INTERVAL 17 HOUR) - greatest(began, midnight + INTERVAL 9 HOUR)
        ))) AS worked
    FROM (
        SELECT *, unnest(generate_series(began::DATE, ended::DATE, INTERVAL 1 DAY)) AS midnight
        FROM spans
    )
)
GROUP BY ticket_id
