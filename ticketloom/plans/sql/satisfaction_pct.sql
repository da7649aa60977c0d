SELECT name, satisfaction_percentage FROM agent_cards
