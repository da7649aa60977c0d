SELECT name, coalesce(printf('%.2f', COLUMNS('^avg_.*')), 'Not Rated') AS '\0' FROM agent_cards
