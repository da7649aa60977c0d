SELECT nullif(COLUMNS(*)::VARCHAR, '') AS '\0'
FROM (
    SELECT * REPLACE (
        strftime(created_at, '%Y-%m-%dT%H:%M:%S.%f') AS created_at,
        strftime(updated_at, '%Y-%m-%dT%H:%M:%S.%f') AS updated_at,
        strftime(metric_updated_at, '%Y-%m-%dT%H:%M:%S.%f') AS metric_updated_at,
        to_json(tags) AS tags
    )
    FROM facts
)
