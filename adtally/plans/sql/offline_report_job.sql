SELECT file_name, advertisersid, adorderid, adcreativeid, reqdate, reqhour, $eight_sums
FROM pending
GROUP BY ALL
