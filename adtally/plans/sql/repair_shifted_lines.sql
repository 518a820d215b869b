WITH judged AS (
    SELECT file_name, line_no, tokens, parts AS unshifted,
           CAST([k FOR k IN range(field_count - 45)
                 IF parts[31 + k] IN ('0', '1') AND parts[32 + k] IN ('0', '1')
                    AND parts[40 + k] IN ('0', '1') AND parts[43 + k] IN ('0', '1')][1] AS INTEGER) AS commas
    FROM checked_lines
    WHERE field_count > 46
),
reread AS (
    SELECT file_name, line_no, commas,
           unshifted[1:14]
           || [regexp_replace(array_to_string(tokens[15:15 + coalesce(commas, 0)], ','),
                              '\A[\x00-\x20]+|[\x00-\x20]+\z', '', 'g')]
           || unshifted[16 + coalesce(commas, 0):] AS parts
    FROM judged
)
SELECT file_name, line_no,
       CASE WHEN commas IS NULL THEN 'unclear' WHEN commas = 0 THEN 'intact' ELSE 'repaired' END AS status,
       commas, appname, uuid, shown::INTEGER AS isshow, cost
FROM (SELECT *, $meaning FROM (SELECT *, $fields FROM reread))
