SELECT advertisersid, adorderid, adcreativeid, reqdate, reqhour, $eight_sums,
       count(DISTINCT file_name) AS file_count
FROM pending
GROUP BY ALL
