SELECT advertisersid, reqdate, reqhour, count(*) AS shows, count(DISTINCT uuid) AS reach
FROM messages
WHERE shown AND uuid <> ''
GROUP BY ALL
