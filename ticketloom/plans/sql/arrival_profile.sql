SELECT s.channel, (slot // 24 + 1)::INTEGER AS weekday_no, (slot % 24)::INTEGER AS hour_no,
    count(ticket_id) AS tickets,
    count(ticket_id) / sum(count(ticket_id)) OVER (PARTITION BY s.channel) * 100
        AS share_percentage,
    avg(reply_minutes) / 60 AS avg_first_reply_time
FROM (
    SELECT channel, unnest(range(168)) AS slot
    FROM (SELECT DISTINCT channel FROM facts WHERE created_at IS NOT NULL)
) s
LEFT JOIN measured m ON m.channel IS NOT DISTINCT FROM s.channel
    AND (isodow(created_at) - 1) * 24 + hour(created_at) = slot
GROUP BY s.channel, slot
