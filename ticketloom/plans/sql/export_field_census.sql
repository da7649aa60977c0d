SELECT entity, member_name,
    CASE
        WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        WHEN kind = 'VARCHAR' THEN 'string'
        ELSE lower(kind)
    END AS json_type,
    count(*) AS records, count(*) / any_value(total) * 100 AS share_percentage,
    min(page_no) AS first_page_no, max(page_no) AS last_page_no
FROM (
    SELECT entity, page_no, total, unnest(json_keys(record)) AS member_name,
        unnest(json_type(record, '$.*')) AS kind
    FROM (
        SELECT *, count(*) OVER (PARTITION BY entity) AS total
        FROM page_records WHERE json_type(record) = 'OBJECT'
    )
)
GROUP BY 1, 2, 3
