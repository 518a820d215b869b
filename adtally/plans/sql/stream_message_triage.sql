SELECT topic, partition_no,
       CASE WHEN field_count < 45 THEN 'dropped' ELSE coalesce(reason, 'accepted') END AS outcome,
       count(*) AS deliveries, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       max(arrived_at) AS last_arrived_at
FROM checked_messages
GROUP BY ALL
