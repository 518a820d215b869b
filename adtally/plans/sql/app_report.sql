SELECT appid, first(appname ORDER BY uses DESC, appname) FILTER (appname <> '') AS appname,
       count(DISTINCT nullif(appname, '')) AS name_variants, $delivery,
       count(DISTINCT nullif(uuid, '')) FILTER (shown) AS shown_users, clicks / nullif(shows, 0) AS click_rate
FROM (SELECT *, count(*) OVER (PARTITION BY appid, appname) AS uses FROM archive)
GROUP BY appid
