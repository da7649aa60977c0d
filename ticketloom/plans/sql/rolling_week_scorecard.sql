SELECT q.group_id, report_end, count(ticket_id) AS solved_tickets,
    avg(happy) * 100 AS satisfaction_percentage, avg(one_touch) * 100 AS one_touch_percentage,
    avg(reply_minutes) / 60 AS avg_first_reply_time
FROM (
    SELECT group_id, unnest(generate_series(
        TIMESTAMP '2023-10-09', TIMESTAMP '2024-02-01', INTERVAL 1 DAY)) AS report_end
    FROM (SELECT DISTINCT group_id FROM facts)
) q
LEFT JOIN done d ON d.group_id IS NOT DISTINCT FROM q.group_id
    AND solved_at BETWEEN report_end - INTERVAL 7 DAY AND report_end
GROUP BY ALL
