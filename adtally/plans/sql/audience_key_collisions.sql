SELECT advertisersid, adorderid, adcreativeid, uuid, show_key AS row_key,
       count(*) OVER (PARTITION BY show_key) AS sharers, count(*) AS records,
       row_number() OVER (PARTITION BY show_key ORDER BY min(record_id)) = 1 AS is_first
FROM archive
GROUP BY advertisersid, adorderid, adcreativeid, uuid, show_key
QUALIFY sharers > 1
