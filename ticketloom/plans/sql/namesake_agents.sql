SELECT assignee_id, name, count(*) OVER (PARTITION BY name) AS namesakes, tickets,
    sum(tickets) OVER (PARTITION BY name)::BIGINT AS name_tickets
FROM (SELECT assignee_id, name, count(*) AS tickets FROM facts WHERE name IS NOT NULL GROUP BY ALL)
QUALIFY namesakes > 1
