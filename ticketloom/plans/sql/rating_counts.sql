SELECT name, good_ratings, bad_ratings FROM agent_cards
