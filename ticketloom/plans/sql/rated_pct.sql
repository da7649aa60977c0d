SELECT name, percentage_tickets_rated FROM agent_cards
