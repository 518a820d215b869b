SELECT advertisersid, adorderid, adcreativeid, count(*) AS records, count(*) FILTER (shown) AS shows,
       count(*) FILTER (clicked) AS clicks, sum(cost) AS cost
FROM (SELECT DISTINCT $field_names, shown, clicked, cost FROM messages)
GROUP BY ALL
