SELECT tier, coalesce(['1h', '4h', '8h', '24h', 'longer'][band_no], 'unknown') AS band, tickets,
    if(band_no IS NULL, NULL,
        sum(tickets) OVER (PARTITION BY tier, band_no IS NULL ORDER BY band_no)
        / sum(tickets) OVER (PARTITION BY tier, band_no IS NULL) * 100) AS cumulative_percentage,
    satisfaction_percentage
FROM (
    SELECT tier,
        CASE WHEN reply_minutes <= 60 THEN 1 WHEN reply_minutes <= 240 THEN 2
            WHEN reply_minutes <= 480 THEN 3 WHEN reply_minutes <= 1440 THEN 4
            WHEN reply_minutes > 1440 THEN 5 END AS band_no,
        count(*) AS tickets, avg(happy) * 100 AS satisfaction_percentage
    FROM done GROUP BY ALL
)
