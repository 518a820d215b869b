SELECT row_key, false AS is_new, CAST(NULL AS VARCHAR) AS file_name,
       make_timestamp(epoch_us(written_at)) AS old_written_at
FROM audience_keys
UNION ALL
SELECT row_key, true, min(file_name), NULL
FROM (SELECT file_name, unnest([show_key, click_key]) AS row_key FROM pending)
ANTI JOIN audience_keys USING (row_key)
GROUP BY row_key
