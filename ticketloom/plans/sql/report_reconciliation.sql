SELECT outcome, count(ticket_id) AS tickets
FROM (
    SELECT unnest(['deleted', 'backlog', 'uncounted_status', 'no_metric_set', 'no_solved_at',
        'outside_period', 'group_table_only', 'both_tables']) AS outcome
)
LEFT JOIN (
    SELECT ticket_id,
        CASE
            WHEN f.status = 'deleted' THEN 'deleted'
            WHEN f.status IN ('open', 'pending') THEN 'backlog'
            WHEN NOT m.completed THEN 'uncounted_status'
            WHEN f.metric_id IS NULL THEN 'no_metric_set'
            WHEN m.solved_at IS NULL THEN 'no_solved_at'
            WHEN m.solved_at NOT BETWEEN '2024-01-22' AND '2024-01-29' THEN 'outside_period'
            WHEN f.name IS NULL THEN 'group_table_only'
            ELSE 'both_tables'
        END AS outcome
    FROM facts_with_deleted f LEFT JOIN measured m USING (ticket_id)
) USING (outcome)
GROUP BY outcome
