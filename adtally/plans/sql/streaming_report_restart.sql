SELECT advertisersid, reqdate, $eight_sums
FROM messages
GROUP BY ALL
