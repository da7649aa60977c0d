SELECT name, count(*) FILTER (sent) AS solved_sent, count(*) FILTER (NOT sent) AS solved_now,
    avg(happy) FILTER (sent) * 100 AS satisfaction_sent,
    avg(happy) FILTER (NOT sent) * 100 AS satisfaction_now,
    count(*) FILTER (alone AND NOT sent) AS tickets_added,
    count(*) FILTER (alone AND sent) AS tickets_removed
FROM (
    SELECT *, count(*) OVER (PARTITION BY name, ticket_id) = 1 AS alone,
        CASE score WHEN 'good' THEN 1 WHEN 'bad' THEN 0 END AS happy
    FROM (
        SELECT false AS sent, ticket_id, name, score, solved_at FROM done
        UNION ALL
        SELECT true, f.ticket_id, name, score, m.solved_at
        FROM facts_at_run f
        JOIN ticket_values t ON t.seq = ticket_seq
        JOIN metric_values m ON m.seq = metric_seq
        WHERE run_at = '2024-01-22' AND status IN ('solved', 'closed')
    )
    WHERE name IS NOT NULL AND solved_at BETWEEN '2024-01-15' AND '2024-01-22'
)
GROUP BY name
