SELECT * EXCLUDE (subject, raw_subject, description) FROM ticket_versions
