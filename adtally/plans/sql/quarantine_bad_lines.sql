SELECT file_name, line_no, line, field_count, reason
FROM checked_lines
WHERE reason IS NOT NULL
