SELECT ticket_id, reply_minutes / 60 AS reply_hours,
    first_resolution_minutes / 60 AS first_resolution_hours,
    full_resolution_minutes / 60 AS full_resolution_hours,
    agent_wait_minutes / 60 AS agent_wait_hours, requester_wait_minutes / 60 AS requester_wait_hours
FROM measured
