WITH outcomes AS (
    SELECT v.id AS ticket_id, min(v.updated_at) AS assigned_at,
        bool_or(u.name IS DISTINCT FROM 'Bot') AS escalated
    FROM ticket_versions v LEFT JOIN newest_users u ON u.id = v.assignee_id
    WHERE v.assignee_id IS NOT NULL GROUP BY v.id
    HAVING assigned_at IS NOT NULL AND first(u.name ORDER BY v.updated_at NULLS LAST, v.seq) = 'Bot'
)
SELECT date_trunc('week', assigned_at)::DATE AS week_start, channel, count(*) AS bot_tickets,
    count(*) FILTER (escalated) AS escalated_tickets,
    count(*) FILTER (contained) AS contained_tickets,
    avg(contained::INTEGER) * 100 AS containment_percentage,
    avg(happy) FILTER (contained) * 100 AS contained_satisfaction,
    avg(happy) FILTER (escalated) * 100 AS escalated_satisfaction
FROM (
    SELECT *, completed AND NOT escalated AS contained,
        CASE score WHEN 'good' THEN 1 WHEN 'bad' THEN 0 END AS happy
    FROM measured JOIN outcomes USING (ticket_id)
)
GROUP BY ALL
