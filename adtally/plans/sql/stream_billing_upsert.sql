SELECT advertisersid, adorderid, reqdate, count(*) AS messages, sum(cost) AS cost,
       sum(CASE WHEN cost <= 0 THEN 0 WHEN advertisersid = '' THEN cost
                ELSE cost / (1 - coalesce(margin, cost)) END) AS payment,
       max(arrived_at) AS last_arrived_at
FROM (SELECT DISTINCT ON (topic, partition_no, msg_offset) * FROM messages WHERE billable)
LEFT JOIN advertiser_margins ON advertiser_id = advertisersid
GROUP BY ALL
