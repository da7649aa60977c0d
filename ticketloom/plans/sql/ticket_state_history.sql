SELECT ticket_id, spell_no, status, assignee_id, min(updated_at) AS valid_from,
    lead(min(updated_at)) OVER (PARTITION BY ticket_id ORDER BY spell_no) AS valid_to,
    count(*) AS versions
FROM (
    SELECT *, sum(changed::INTEGER) OVER (PARTITION BY ticket_id ORDER BY updated_at)::INTEGER
        AS spell_no
    FROM (
        SELECT *, (status, assignee_id) IS DISTINCT FROM
            lag((status, assignee_id)) OVER (PARTITION BY ticket_id ORDER BY updated_at) AS changed
        FROM timeline
    )
)
GROUP BY ticket_id, spell_no, status, assignee_id
