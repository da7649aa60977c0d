WITH RECURSIVE links AS (
    SELECT a, b FROM (SELECT ticket_id AS a, unnest([problem_id, followup_of]) AS b FROM facts)
    WHERE b IN (SELECT ticket_id FROM facts)
),
both_ways AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
reached AS (
    SELECT ticket_id, ticket_id AS origin FROM facts
    UNION
    SELECT b, origin FROM reached JOIN both_ways ON a = ticket_id WHERE origin < b
)
SELECT ticket_id, case_id, count(*) OVER whole_case AS case_tickets,
    count(DISTINCT requester_id) OVER whole_case AS case_requesters,
    count(*) FILTER (status IN ('open', 'pending')) OVER whole_case AS case_backlog
FROM facts
JOIN (SELECT ticket_id, min(origin) AS case_id FROM reached GROUP BY ALL) USING (ticket_id)
WINDOW whole_case AS (PARTITION BY case_id)
