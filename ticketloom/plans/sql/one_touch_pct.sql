SELECT name, one_touch_percentage FROM agent_cards
