WITH records AS (
    SELECT *, count(*) AS copies
    FROM (
        SELECT 'tickets' AS entity, id, seq, fetched_at, updated_at FROM ticket_versions
        UNION ALL SELECT 'users', id, seq, fetched_at, updated_at FROM user_versions
        UNION ALL SELECT 'metric_sets', ticket_id, seq, fetched_at, updated_at
        FROM metric_set_versions
    )
    GROUP BY ALL
)
SELECT entity, fetched_at::DATE AS fetch_date, sum(copies)::BIGINT AS row_count,
    count(*) AS records, count(*) FILTER (updated_at IS NULL) AS undated_records,
    count(*) FILTER (tied) AS tied_records, count(*) FILTER (late) AS late_records
FROM (
    SELECT r.*, bool_or(e.updated_at = r.updated_at) AS tied,
        bool_or(e.updated_at > r.updated_at) AS late
    FROM records r LEFT JOIN records e ON e.entity = r.entity AND e.id = r.id AND e.seq < r.seq
    GROUP BY ALL
)
GROUP BY ALL
