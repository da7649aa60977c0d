SELECT ticket_id,
    CASE WHEN o.run_at IS NULL THEN 'insert' WHEN n.run_at IS NULL THEN 'delete' ELSE 'update' END
        AS change_type,
    [
        differing FOR differing IN [
            if(o.status IS DISTINCT FROM n.status, 'status', NULL),
            if(o.assignee_id IS DISTINCT FROM n.assignee_id, 'assignee_id', NULL),
            if(o.name IS DISTINCT FROM n.name, 'name', NULL),
            if(o.satisfaction_rating IS DISTINCT FROM n.satisfaction_rating,
                'satisfaction_rating', NULL),
            if(o.custom_fields IS DISTINCT FROM n.custom_fields, 'custom_fields', NULL),
            if(o.solved_at IS DISTINCT FROM n.solved_at, 'solved_at', NULL),
            if(o.replies IS DISTINCT FROM n.replies, 'replies', NULL)
        ] IF differing IS NOT NULL AND o.run_at < n.run_at
    ] AS changed_columns,
    o.status AS old_status, n.status AS new_status
FROM (SELECT * FROM facts_at_run WHERE run_at = '2024-01-22') o
FULL JOIN (SELECT * FROM facts_at_run WHERE run_at = '2024-01-29') n USING (ticket_id)
WHERE change_type <> 'update' OR len(changed_columns) > 0
