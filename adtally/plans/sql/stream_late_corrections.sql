SELECT advertisersid, hour_start, count(*) FILTER (NOT late) AS on_time_records,
       count(*) FILTER (late) AS late_records, count(*) FILTER (late AND shown) AS late_shows,
       coalesce(sum(cost) FILTER (NOT late), 0) AS on_time_cost,
       coalesce(sum(cost) FILTER (late), 0) AS late_cost, max(arrived_at) AS settled_at
FROM (
    SELECT *, date_trunc('hour', ts) AS hour_start, arrived_at >= hour_start + INTERVAL 70 MINUTE AS late
    FROM messages
    WHERE ts IS NOT NULL
)
GROUP BY ALL
