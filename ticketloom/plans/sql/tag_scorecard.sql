SELECT tag, count(*) AS solved_tickets, avg(happy) * 100 AS satisfaction_percentage,
    avg(one_touch) * 100 AS one_touch_percentage, avg(reply_minutes) / 60 AS avg_first_reply_time
FROM (SELECT *, unnest(list_distinct(tags)) AS tag FROM done) GROUP BY tag
