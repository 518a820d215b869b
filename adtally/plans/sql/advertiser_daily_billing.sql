WITH charges AS (
    SELECT advertisersid, day, cost, (
        SELECT last(fetch_id ORDER BY fetched_at, fetch_id) FROM responses WHERE good AND fetched_at <= ts
    ) AS in_force
    FROM archive
    WHERE ts IS NOT NULL AND cost > 0
),
priced AS (
    SELECT *, coalesce(margin >= 1, true) AS unpriced,
           cost / (1 - CASE WHEN unpriced THEN 0 ELSE margin END) AS paid
    FROM charges LEFT JOIN response_margins ON fetch_id = in_force AND advertiser_id = advertisersid
)
SELECT advertisersid, day, count(*) AS records, count(*) FILTER (unpriced) AS unpriced_records,
       sum(cost) AS cost, sum(paid) AS payment, sum(paid - cost) AS profit
FROM priced
GROUP BY ALL
