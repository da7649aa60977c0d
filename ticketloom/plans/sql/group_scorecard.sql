SELECT * FROM group_cards
