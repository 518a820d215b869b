WITH shows AS (
    FROM archive WHERE shown AND uuid <> '' AND provider IS NOT NULL
), people AS (
    SELECT advertisersid, uuid, count(DISTINCT provider) AS routes FROM shows GROUP BY ALL
), reached AS (
    SELECT advertisersid, provider, uuid, count(*) AS n FROM shows GROUP BY ALL
)
SELECT advertisersid, provider, sum(n)::BIGINT AS shows, count(*) AS reach,
       count(*) FILTER (routes = 1) AS exclusive_reach, sum(1 / routes) AS credited_reach
FROM reached JOIN people USING (advertisersid, uuid)
GROUP BY ALL
