WITH seen AS (SELECT advertisersid, day, uuid FROM archive WHERE shown AND uuid <> '' AND ts IS NOT NULL)
SELECT advertisersid, day, count(*) AS shows, count(DISTINCT uuid) AS day_reach,
       (SELECT count(DISTINCT uuid) FROM seen AS week
        WHERE week.advertisersid = seen.advertisersid AND week.day BETWEEN seen.day - 6 AND seen.day)
           AS week_reach
FROM seen
GROUP BY advertisersid, day
