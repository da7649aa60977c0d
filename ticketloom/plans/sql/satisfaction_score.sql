SELECT seq, satisfaction_rating, score FROM ticket_versions JOIN ticket_values USING (seq)
