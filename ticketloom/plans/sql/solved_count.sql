SELECT name, solved_tickets FROM agent_cards
