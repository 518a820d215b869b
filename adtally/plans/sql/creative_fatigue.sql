WITH days AS (
    SELECT advertisersid, adorderid, adcreativeid,
           row_number() OVER (PARTITION BY advertisersid, adorderid, adcreativeid, uuid ORDER BY day) AS turn,
           count(*) FILTER (shown) AS day_shows, count(*) FILTER (clicked) AS day_clicks
    FROM archive
    WHERE uuid <> '' AND ts IS NOT NULL
    GROUP BY advertisersid, adorderid, adcreativeid, uuid, day
    HAVING day_shows > 0
)
SELECT advertisersid, adorderid, adcreativeid, turn::INTEGER AS day_seen, count(*) AS user_count,
       sum(day_shows)::BIGINT AS shows, sum(day_clicks)::BIGINT AS clicks, clicks / shows AS click_rate
FROM days
GROUP BY advertisersid, adorderid, adcreativeid, turn
