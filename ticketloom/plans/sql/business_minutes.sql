SELECT ticket_id, reply_minutes, first_resolution_minutes, full_resolution_minutes,
    agent_wait_minutes, requester_wait_minutes
FROM measured
