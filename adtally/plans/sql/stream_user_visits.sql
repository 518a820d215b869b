WITH marked AS (
    SELECT *,
           coalesce(ts > lag(ts) OVER (PARTITION BY uuid ORDER BY ts) + INTERVAL 1800 SECOND, true) AS begins
    FROM timely_messages
    WHERE uuid <> ''
)
SELECT uuid, min(ts) AS visit_start, max(ts) AS visit_end, count(*) AS records,
       count(*) FILTER (shown) AS shows, count(*) FILTER (clicked) AS clicks, sum(cost) AS cost
FROM (SELECT *, count(*) FILTER (begins) OVER (PARTITION BY uuid ORDER BY ts) AS visit FROM marked)
GROUP BY uuid, visit
