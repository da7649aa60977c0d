SELECT audience_id, recipients, len(recipients) AS recipient_count FROM audiences
