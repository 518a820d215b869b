WITH marked AS (
    SELECT *, coalesce(ts > lag(ts) OVER (PARTITION BY ip ORDER BY ts) + INTERVAL 10 SECOND, true) AS begins
    FROM archive
    WHERE ts IS NOT NULL AND ip <> '' AND mode_no = 3
)
SELECT ip, min(ts) AS burst_start, max(ts) AS burst_end, count(*) AS attempts,
       count(*) FILTER (clicked) AS effective_clicks, count(DISTINCT nullif(uuid, '')) AS user_count,
       count(DISTINCT (advertisersid, adorderid, adcreativeid)) AS ad_count
FROM (SELECT *, count(*) FILTER (begins) OVER (PARTITION BY ip ORDER BY ts) AS run FROM marked)
GROUP BY ip, run
HAVING attempts >= 5
