SELECT row_key,
       CASE WHEN bool_and(archived) THEN 'archive' WHEN bool_or(archived) THEN 'both' ELSE 'state' END
           AS origin,
       count(*) FILTER (archived) AS records, min(ts) AS first_seen
FROM (
    SELECT unnest([show_key, click_key]) AS row_key, ts, true AS archived FROM archive
    UNION ALL
    SELECT row_key, make_timestamp(epoch_us(written_at)), false FROM audience_keys
)
GROUP BY ALL
