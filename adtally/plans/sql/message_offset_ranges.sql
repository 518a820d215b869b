WITH offsets AS (
    SELECT topic, partition_no, msg_offset, count(*) - 1 AS repeats,
           msg_offset - row_number() OVER (PARTITION BY topic, partition_no ORDER BY msg_offset) AS run
    FROM ad_messages
    GROUP BY topic, partition_no, msg_offset
)
SELECT topic, partition_no, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       sum(repeats)::BIGINT AS redeliveries,
       coalesce(run - lag(run) OVER (PARTITION BY topic, partition_no ORDER BY run), 0) AS missing_before
FROM offsets
GROUP BY topic, partition_no, run
