WITH RECURSIVE parents AS (
    SELECT c.ticket_id, c.created_at, p.ticket_id AS parent_id
    FROM facts c LEFT JOIN facts p ON p.ticket_id = c.followup_of AND p.ticket_id < c.ticket_id
),
traced AS (
    SELECT ticket_id, ticket_id AS root_id, 0 AS depth, created_at AS root_created_at
    FROM parents WHERE parent_id IS NULL
    UNION ALL
    SELECT c.ticket_id, root_id, depth + 1, root_created_at
    FROM traced t JOIN parents c ON c.parent_id = t.ticket_id
)
SELECT ticket_id, root_id, depth, count(*) OVER (PARTITION BY root_id) AS chain_tickets,
    root_created_at
FROM traced
