SELECT * FROM agent_cards
