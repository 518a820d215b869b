WITH viewers AS (
    SELECT advertisersid, adorderid, uuid, count(*) FILTER (shown) AS frequency, bool_or(clicked) AS clicker
    FROM archive
    WHERE uuid <> ''
    GROUP BY ALL
    HAVING frequency > 0
)
SELECT advertisersid, adorderid, frequency, count(*) AS user_count,
       count(*) FILTER (clicker) AS clicking_users,
       (sum(count(*)) OVER (PARTITION BY advertisersid, adorderid ORDER BY frequency DESC))::BIGINT
           AS users_at_least,
       count(*) / sum(count(*)) OVER (PARTITION BY advertisersid, adorderid) AS user_share
FROM viewers
GROUP BY advertisersid, adorderid, frequency
