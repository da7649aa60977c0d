SELECT kind, source_id, count(*) AS estimated_tickets,
    sum(count(*)) OVER (PARTITION BY kind)::BIGINT AS total_tickets
FROM (
    SELECT unnest(['requester', 'organization']) AS kind,
        unnest([requester_id, organization_id]) AS source_id
    FROM facts
)
WHERE source_id IS NOT NULL GROUP BY kind, source_id
QUALIFY estimated_tickets * 200 >= total_tickets
