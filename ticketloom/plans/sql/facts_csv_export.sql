SELECT * REPLACE (
    nullif(status, '') AS status, nullif(name, '') AS name, nullif(priority, '') AS priority,
    nullif(ticket_type, '') AS ticket_type, nullif(channel, '') AS channel,
    nullif(satisfaction_rating, '') AS satisfaction_rating,
    nullif(custom_fields, '') AS custom_fields, nullif(solved_at, '') AS solved_at,
    nullif(reply_time_in_minutes, '') AS reply_time_in_minutes,
    nullif(first_resolution_time_in_minutes, '') AS first_resolution_time_in_minutes,
    nullif(full_resolution_time_in_minutes, '') AS full_resolution_time_in_minutes,
    nullif(agent_wait_time_in_minutes, '') AS agent_wait_time_in_minutes,
    nullif(requester_wait_time_in_minutes, '') AS requester_wait_time_in_minutes
)
FROM facts
