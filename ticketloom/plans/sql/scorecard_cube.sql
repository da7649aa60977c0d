SELECT grouping(assignee_group, tier, channel, priority)::INTEGER AS rolled_up,
    assignee_group, tier, channel, priority, count(*) AS solved_tickets,
    avg(happy) * 100 AS satisfaction_percentage, avg(one_touch) * 100 AS one_touch_percentage,
    avg(reply_minutes) / 60 AS avg_first_reply_time
FROM done GROUP BY CUBE (assignee_group, tier, channel, priority) HAVING count(*) > 0
