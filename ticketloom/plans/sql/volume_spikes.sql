WITH daily AS (
    SELECT group_id, created_at::DATE AS created_on, count(*) AS tickets
    FROM facts WHERE group_id IS NOT NULL GROUP BY ALL
)
SELECT group_id, spike_date, tickets, total / 28 AS baseline_mean,
    sqrt(28 * squares - total * total) / 28 AS baseline_stddev,
    (tickets - baseline_mean) / nullif(baseline_stddev, 0) AS z_score
FROM (
    SELECT d.group_id, d.created_on AS spike_date, d.tickets, coalesce(sum(b.tickets), 0) AS total,
        coalesce(sum(b.tickets * b.tickets), 0) AS squares
    FROM daily d
    LEFT JOIN daily b ON b.group_id = d.group_id AND d.created_on - b.created_on BETWEEN 1 AND 28
    WHERE d.created_on BETWEEN '2023-10-30' AND '2024-01-31' GROUP BY ALL
)
WHERE 28 * tickets > total
    AND (28 * tickets - total) * (28 * tickets - total) > 9 * (28 * squares - total * total)
