SELECT name, enterprise_tickets, teams_tickets FROM agent_cards
