SELECT section, label, row_number() OVER (PARTITION BY section ORDER BY label)::INTEGER AS row_no,
    solved_tickets, backlog_tickets, open_tickets, pending_tickets, enterprise_tickets,
    teams_tickets, good_ratings, bad_ratings,
    coalesce(printf('%.2f%%', satisfaction_percentage), 'Not Rated') AS satisfaction,
    coalesce(printf('%.2f%%', one_touch_percentage), 'Not Rated') AS one_touch,
    coalesce(printf('%.2f', avg_first_reply_time), 'Not Rated') AS first_reply_hours
FROM (
    SELECT 'group' AS section, assignee_group AS label, * FROM group_cards
    UNION ALL BY NAME SELECT 'agent' AS section, name AS label, * FROM agent_cards
)
