SELECT advertisersid, adorderid, adcreativeid, count(DISTINCT show_key) AS audience,
       count(DISTINCT show_key) FILTER (show_key NOT IN (SELECT row_key FROM audience_keys)) AS new_audience
FROM pending
GROUP BY ALL
