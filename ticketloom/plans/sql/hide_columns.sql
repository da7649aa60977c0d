SELECT name, solved_tickets, enterprise_tickets, teams_tickets, good_ratings, bad_ratings,
    satisfaction_percentage, one_touch_percentage, avg_first_reply_time
FROM agent_cards
