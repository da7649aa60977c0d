SELECT seq, NULL::BIGINT AS page_no, NULL::INTEGER AS record_no, id, updated_at, status, assignee_id
FROM ticket_versions
UNION ALL
SELECT NULL, page_no, record_no, record_key, updated_at, record ->> '$.status',
    try_cast((record -> '$.assignee_id')::VARCHAR AS BIGINT)
FROM page_records WHERE entity = 'tickets'
