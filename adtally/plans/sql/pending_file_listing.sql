SELECT file_name,
       CASE WHEN ends_with(file_name, '.done') THEN 'done' ELSE 'pending' END AS status,
       make_timestamp(epoch_us(modified_at)) AS modified_at, line_count, byte_count,
       CASE WHEN status = 'pending' THEN row_number() OVER (PARTITION BY status ORDER BY file_name) END
           AS run_order
FROM (
    SELECT file_name, modified_at, count(line) AS line_count,
           CAST(coalesce(sum(strlen(line) + 1), 0) AS BIGINT) AS byte_count
    FROM log_files FULL JOIN log_lines USING (file_name)
    GROUP BY ALL
)
