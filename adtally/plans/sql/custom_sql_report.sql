-- With the default report.
WITH in_sequence AS (
    SELECT file_name AS source, 1 AS job, *,
           row_number() OVER (
               ORDER BY file_name, requestdate = '', requestdate, sessionid, line) AS turn
    FROM pending
    UNION ALL BY NAME
    SELECT 'stream-' || strftime(arrived_at, '%Y%m%d%H%M') AS source, 2 AS job, *,
           row_number() OVER (ORDER BY arrived_at, topic, partition_no, msg_offset) AS turn
    FROM messages
),
flagged AS (
    SELECT *, row_number() OVER (PARTITION BY show_key ORDER BY job, turn) = 1
              AND show_key NOT IN (SELECT row_key FROM audience_keys) AS is_new
    FROM in_sequence
)
SELECT source AS report_source, provincename, count(*) AS records, count(*) FILTER (shown) AS shows,
       count(*) FILTER (clicked) AS clicks, sum(cost) AS cost,
       count(*) FILTER (is_new) AS new_audience
FROM flagged
GROUP BY ALL
