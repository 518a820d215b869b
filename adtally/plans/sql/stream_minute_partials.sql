SELECT date_trunc('minute', arrived_at) AS batch_start,
       advertisersid, adorderid, adcreativeid, reqdate, reqhour, $eight_sums
FROM messages
GROUP BY ALL
