SELECT ticket_id, updated_at AS idle_since, status, assignee_id,
    lead(updated_at) OVER (PARTITION BY ticket_id ORDER BY updated_at) AS resumed_at
FROM timeline
QUALIFY status IN ('new', 'open')
    AND coalesce(resumed_at, max(updated_at) OVER ()) > updated_at + INTERVAL 48 HOUR
