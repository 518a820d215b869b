WITH days AS (
    SELECT advertisersid, adorderid, day, count(*) AS shows, count(DISTINCT uuid) AS reach,
           count(DISTINCT uuid) FILTER (day = first_day) AS new_users
    FROM (
        SELECT *, min(day) OVER (PARTITION BY advertisersid, adorderid, uuid) AS first_day
        FROM archive
        WHERE shown AND ts IS NOT NULL AND uuid <> ''
    )
    GROUP BY ALL
)
SELECT *, reach - new_users AS returning_users,
       (sum(new_users) OVER (PARTITION BY advertisersid, adorderid ORDER BY day))::BIGINT AS cumulative_reach
FROM days
