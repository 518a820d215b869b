WITH delivered AS (
    SELECT DISTINCT topic, partition_no, msg_offset, sessionid, ts, shown, clicked
    FROM timely_messages
    WHERE sessionid <> ''
)
SELECT c.topic AS click_topic, c.partition_no AS click_partition, c.msg_offset AS click_offset,
       s.topic AS show_topic, s.partition_no AS show_partition, s.msg_offset AS show_offset,
       c.sessionid, date_diff('second', s.ts, c.ts) AS delay_seconds
FROM (FROM delivered WHERE clicked) AS c
LEFT JOIN (FROM delivered WHERE shown) AS s
       ON s.sessionid = c.sessionid AND s.ts BETWEEN c.ts - INTERVAL 1800 SECOND AND c.ts
