SELECT c.record_id AS click_record_id, c.advertisersid, c.uuid, count(s.record_id) AS candidates,
       last(s.record_id ORDER BY s.ts, s.record_id) AS show_record_id,
       min(date_diff('second', s.ts, c.ts)) AS delay_seconds
FROM (FROM archive WHERE clicked) AS c
LEFT JOIN (FROM archive WHERE shown AND uuid <> '') AS s
       ON s.advertisersid = c.advertisersid AND s.adorderid = c.adorderid AND s.adcreativeid = c.adcreativeid
      AND s.uuid = c.uuid AND s.ts BETWEEN c.ts - INTERVAL 24 HOUR AND c.ts
GROUP BY ALL
