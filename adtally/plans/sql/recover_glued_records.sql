WITH pieces AS (
    SELECT file_name, line_no, parts AS whole, unnest(range(1, (field_count - 1) // 45)) AS k
    FROM checked_lines
),
plausible AS (
    SELECT file_name, line_no, (k + 1)::INTEGER AS part, $fields
    FROM (SELECT *, whole[45 * k + 1:] AS parts FROM pieces)
    WHERE list_has_all(['0', '1'], [iseffective, isbilling, isbid, iswin])
)
SELECT file_name, line_no, part, advertisersid, adorderid, adcreativeid, reqdate, reqhour, uuid,
       shown::INTEGER AS isshow, clicked::INTEGER AS isclick, cost
FROM (SELECT *, $meaning FROM plausible)
