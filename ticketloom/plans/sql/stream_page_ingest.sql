SELECT entity, fetched_at::DATE AS fetch_date, count(*) AS records,
    count(DISTINCT page_no) AS page_count, count(DISTINCT record_key) AS distinct_keys,
    max(updated_at) AS newest_updated_at
FROM page_records GROUP BY ALL
