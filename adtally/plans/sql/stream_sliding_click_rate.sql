SELECT advertisersid, time_bucket(INTERVAL 5 MINUTE, ts) - to_minutes(back) AS window_start,
       count(*) AS records, count(*) FILTER (shown) AS shows, count(*) FILTER (clicked) AS clicks,
       sum(cost) AS cost, clicks / nullif(shows, 0) AS click_rate
FROM (SELECT *, unnest([0, 5, 10]) AS back FROM timely_messages)
GROUP BY 1, 2
