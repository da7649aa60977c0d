SELECT name, n AS ratings, p * 100 AS satisfaction_percentage,
    if(p = 0, 0, (centre - margin) * 100) AS lower_percentage,
    if(p = 1, 100, (centre + margin) * 100) AS upper_percentage,
    CASE WHEN lower_percentage > overall THEN 'above' WHEN upper_percentage < overall THEN 'below'
        ELSE 'unclear' END AS standing
FROM (
    SELECT name, count(*) AS n, avg(happy) AS p,
        (p + 1.96 ** 2 / (2 * n)) / (1 + 1.96 ** 2 / n) AS centre,
        1.96 * sqrt(p * (1 - p) / n + 1.96 ** 2 / (4 * n * n)) / (1 + 1.96 ** 2 / n) AS margin,
        (SELECT avg(happy) * 100 FROM done) AS overall
    FROM done WHERE happy IS NOT NULL AND name IS NOT NULL GROUP BY name
)
