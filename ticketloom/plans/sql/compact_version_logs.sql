SELECT entity, record_key, seq, updated_at,
    count(*) OVER (PARTITION BY entity, record_key) - 1 AS rows_dropped
FROM (
    SELECT 'tickets' AS entity, id AS record_key, seq, updated_at FROM ticket_versions
    UNION ALL SELECT 'users', id, seq, updated_at FROM user_versions
    UNION ALL SELECT 'metric_sets', ticket_id, seq, updated_at FROM metric_set_versions
)
QUALIFY row_number() OVER (
    PARTITION BY entity, record_key ORDER BY updated_at DESC NULLS FIRST, seq DESC) = 1
