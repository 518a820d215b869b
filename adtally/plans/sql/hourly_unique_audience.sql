SELECT advertisersid, adorderid, adcreativeid, reqdate, reqhour,
       count(*) FILTER (audience_show) AS independentaudiencesum,
       count(*) FILTER (audience_click) AS independentaudienceclickaudiencesum,
       count(DISTINCT nullif(uuid, '')) FILTER (audience_show) AS shown_users,
       count(DISTINCT nullif(uuid, '')) FILTER (audience_click) AS clicking_users,
       count(*) FILTER (uuid = '') AS anonymous_records
FROM archive
WHERE audience_show OR audience_click
GROUP BY ALL
