SELECT fetched_at::DATE AS fetch_date, max(fetched_at) - INTERVAL 7 DAY AS period_start,
    max(fetched_at) AS period_end
FROM ticket_versions GROUP BY ALL
