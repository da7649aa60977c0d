WITH newest AS (
    SELECT * FROM page_records WHERE record_key IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY entity, record_key
        ORDER BY updated_at DESC NULLS FIRST, page_no DESC, record_no DESC) = 1
),
live AS (
    SELECT record_key AS ticket_id, updated_at, record ->> '$.status' AS status,
        try_cast((record -> '$.assignee_id')::VARCHAR AS BIGINT) AS assignee_id,
        json_extract(record, '$.satisfaction_rating.score') AS score,
        [
            entry FOR entry IN json_extract(record, '$.custom_fields[*]')
                || [json_extract(record, '$.custom_fields')]
            IF try_cast(json_extract(entry, '$.id')::VARCHAR AS DOUBLE) = 9000000001
        ][1] AS tier_entry
    FROM newest WHERE entity = 'tickets' AND status IS DISTINCT FROM 'deleted'
)
SELECT ticket_id, t.updated_at, status, assignee_id, u.record ->> '$.name' AS name,
    try_cast((m.record -> '$.id')::VARCHAR AS BIGINT) AS metric_id,
    m.record ->> '$.solved_at' AS solved_at,
    try_cast((m.record -> '$.replies')::VARCHAR AS BIGINT) AS replies,
    if(json_type(score) = 'VARCHAR', score ->> '$', NULL) AS score,
    if(json_type(tier_entry, '$.value') = 'VARCHAR', tier_entry ->> '$.value', NULL) AS tier,
    try_cast((m.record -> '$.reply_time_in_minutes.business')::VARCHAR AS DOUBLE) / 60
        AS reply_hours
FROM live t
LEFT JOIN newest u ON u.entity = 'users' AND u.record_key = t.assignee_id
LEFT JOIN newest m ON m.entity = 'metric_sets' AND m.record_key = t.ticket_id
