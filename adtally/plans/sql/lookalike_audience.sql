WITH RECURSIVE links AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY uuid) AS apps, count(*) OVER (PARTITION BY appid) AS users
    FROM (SELECT DISTINCT uuid, appid FROM archive WHERE uuid <> '' AND appid <> '')
),
devices AS MATERIALIZED (
    SELECT *, CASE WHEN is_seed THEN 1 / count(*) FILTER (is_seed) OVER () ELSE 0 END AS base
    FROM (SELECT DISTINCT uuid, uuid IN (SELECT uuid FROM archive WHERE clicked AND advertisersid = '17')
                     AS is_seed
          FROM links)
),
walk(step, uuid, score) AS (
    SELECT 0, uuid, base FROM devices
    UNION ALL
    SELECT step + 1, uuid, 0.15 * base + 0.85 * sum(total / users)
    FROM (SELECT step, appid, sum(score / apps) AS total FROM walk JOIN links USING (uuid)
          WHERE step < 10 GROUP BY ALL)
    JOIN links USING (appid) JOIN devices USING (uuid)
    GROUP BY step, uuid, base
)
SELECT uuid, is_seed, score
FROM walk JOIN devices USING (uuid)
WHERE step = 10
