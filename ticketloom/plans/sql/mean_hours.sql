SELECT name, COLUMNS('^avg_') FROM agent_cards
