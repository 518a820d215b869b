WITH loads AS (
    SELECT advertisersid, adorderid, uuid,
           row_number() OVER (PARTITION BY advertisersid, adorderid, uuid ORDER BY ts, record_id)
           - count(*) OVER (PARTITION BY advertisersid, adorderid, uuid ORDER BY ts
                            RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 24 HOUR PRECEDING) AS recent
    FROM archive
    WHERE shown AND ts IS NOT NULL AND uuid <> ''
)
SELECT advertisersid, adorderid, count(*) AS shows, count(*) FILTER (recent > 3) AS excess_shows,
       count(DISTINCT uuid) FILTER (recent > 3) AS excess_users, max(recent) AS max_load
FROM loads
GROUP BY ALL
