SELECT file_name, line_no,
       (SELECT coalesce(max(record_id), 0) FROM ad_records)
           + row_number() OVER (ORDER BY file_name, line_no) AS record_id,
       $fields
FROM (SELECT *, string_split(rtrim(line, ','), ',') AS parts FROM log_lines)
WHERE ends_with(file_name, '.done') AND parts <> ['']
