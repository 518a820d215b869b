WITH timed AS (
    SELECT processnode, day, hour(ts)::INTEGER AS hour FROM archive WHERE ts IS NOT NULL
), grid AS (
    SELECT *, unnest(range(24))::INTEGER AS hour
    FROM (SELECT processnode, day, count(*) AS of_collector FROM timed GROUP BY ALL)
)
SELECT processnode, day, hour, coalesce(own, 0) AS records,
       of_collector * (coalesce(of_hour, 0) / of_day) AS expected,
       (records - expected) / nullif(sqrt(expected), 0) AS zscore
FROM grid
JOIN (SELECT day, count(*) AS of_day FROM timed GROUP BY ALL) USING (day)
LEFT JOIN (SELECT day, hour, count(*) AS of_hour FROM timed GROUP BY ALL) USING (day, hour)
LEFT JOIN (SELECT processnode, day, hour, count(*) AS own FROM timed GROUP BY ALL) USING (processnode, day, hour)
