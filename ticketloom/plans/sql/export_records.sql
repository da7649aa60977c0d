SELECT page_no, entity, record_no, record_key, updated_at,
    if(entity = 'tickets' AND json_type(record, '$.status') = 'VARCHAR',
        record ->> '$.status', NULL) AS status,
    if(entity = 'users' AND json_type(record, '$.name') = 'VARCHAR',
        record ->> '$.name', NULL) AS name,
    if(entity = 'metric_sets' AND json_type(record, '$.replies') LIKE '%BIGINT',
        try_cast(record ->> '$.replies' AS BIGINT), NULL) AS replies
FROM page_records
