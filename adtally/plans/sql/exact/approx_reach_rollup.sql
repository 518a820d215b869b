SELECT CASE grouping(advertisersid, adorderid, adcreativeid)
           WHEN 0 THEN 'creative' WHEN 1 THEN 'order' WHEN 3 THEN 'advertiser' ELSE 'total' END AS grain,
       advertisersid, adorderid, adcreativeid, count(*) AS shows, count(DISTINCT uuid) AS reach
FROM archive
WHERE shown AND uuid <> ''
GROUP BY ROLLUP (advertisersid, adorderid, adcreativeid)
HAVING shows > 0
