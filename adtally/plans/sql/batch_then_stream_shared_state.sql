WITH in_sequence AS (
    SELECT 'batch' AS job, *,
           row_number() OVER (ORDER BY file_name, requestdate = '', requestdate, sessionid, line) AS turn
    FROM pending
    UNION ALL BY NAME
    SELECT 'stream' AS job, *,
           row_number() OVER (ORDER BY arrived_at, topic, partition_no, msg_offset) AS turn
    FROM messages
),
flagged AS (
    SELECT *, row_number() OVER (PARTITION BY show_key ORDER BY job, turn) = 1 AS is_first FROM in_sequence
)
SELECT job, advertisersid, adorderid, adcreativeid, reqdate, reqhour,
       count(*) FILTER (shown) AS isshowsum,
       count(*) FILTER (clicked) AS isclicksum,
       count(*) FILTER (is_first AND show_key NOT IN (SELECT row_key FROM audience_keys)) AS newaudiencesum,
       count(*) FILTER (is_first AND click_key NOT IN (SELECT row_key FROM audience_keys))
           AS newclickaudiencesum
FROM flagged
GROUP BY ALL
