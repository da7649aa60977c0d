SELECT ticket_id, status, solved_at,
    coalesce(solved_at BETWEEN '2024-01-22' AND '2024-01-29', false) AS in_period,
    completed, coalesce(status IN ('open', 'pending'), false) AS backlog
FROM scoped
