SELECT * FROM group_cards AS labelled(
    "Team", "Solved Tickets", "Backlog Tickets", "Open Tickets", "Pending Tickets",
    "Enterprise Tickets", "Teams Tickets", "Good Ratings", "Bad Ratings", "Satisfaction %",
    "% of Tickets Rated", "% of One-Touch Tickets", "Avg First Reply Time (hrs)",
    "Avg Requester Wait Time (hrs)", "Avg Last Assignment to Resolution (hrs)",
    "Avg Full Resolution Time (hrs)"
)
