SELECT name, coalesce(printf('%.2f%%', COLUMNS('.*percentage.*')), 'Not Rated') AS '\0'
FROM agent_cards
