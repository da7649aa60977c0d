SELECT DISTINCT fetched_at::DATE AS fetch_date,
    concat('Support Team Metrics (', fetch_date - 7, ' - ', fetch_date, ')') AS subject,
    concat(fetch_date - 7, ' to ', fetch_date) AS period
FROM ticket_versions
