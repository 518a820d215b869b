WITH apps AS (
    SELECT uuid, list(appid ORDER BY uses DESC, appid)[1:3] AS apps
    FROM (SELECT uuid, appid, count(*) AS uses FROM archive WHERE appid <> '' GROUP BY ALL)
    GROUP BY ALL
),
places AS (
    SELECT uuid, provincename, cityname
    FROM archive
    WHERE ts IS NOT NULL AND provincename <> '' AND cityname <> ''
    QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY ts DESC, record_id DESC) = 1
),
activity AS (
    SELECT uuid, count(*) AS records, count(*) FILTER (shown) AS shows, count(*) FILTER (clicked) AS clicks,
           count(DISTINCT nullif(advertisersid, '')) AS advertisers,
           min(ts) AS first_seen, max(ts) AS last_seen
    FROM archive
    WHERE uuid <> ''
    GROUP BY ALL
)
SELECT * EXCLUDE apps, coalesce(apps.apps, []) AS top_apps
FROM activity LEFT JOIN places USING (uuid) LEFT JOIN apps USING (uuid)
