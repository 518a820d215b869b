SELECT CASE grouping(provincename, cityname, district)
           WHEN 0 THEN 'district' WHEN 1 THEN 'city' WHEN 3 THEN 'province' ELSE 'total' END AS grain,
       provincename, cityname, district, $delivery
FROM archive
GROUP BY ROLLUP (provincename, cityname, district)
