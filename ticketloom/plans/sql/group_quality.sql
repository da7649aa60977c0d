SELECT * EXCLUDE (solved_tickets, backlog_tickets, open_tickets, pending_tickets)
FROM group_cards WHERE solved_tickets > 0
