SELECT ticket_id, status, solved_at FROM week_done
