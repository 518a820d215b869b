WITH fields AS (
    SELECT unnest(string_split('$field_names', ', ')) AS field_name, unnest(range(46))::INTEGER AS field_no
),
cells AS (
    SELECT *, regexp_replace(stored, '\A[\x00-\x20]+|[\x00-\x20]+\z', '', 'g') AS trimmed
    FROM (SELECT record_id, unnest(range(46)) AS field_no, unnest([$field_names]) AS stored FROM ad_records)
),
tops AS (
    SELECT field_no, trimmed AS top_value, count(*) AS uses
    FROM cells
    WHERE trimmed <> ''
    GROUP BY field_no, trimmed
    QUALIFY row_number() OVER (PARTITION BY field_no ORDER BY uses DESC, top_value) = 1
)
SELECT field_name, fields.field_no, count(record_id) - count(stored) AS null_count,
       count(*) FILTER (trimmed = '') AS empty_count, count(*) FILTER (trimmed <> stored) AS padded_count,
       count(DISTINCT nullif(trimmed, '')) AS distinct_count,
       coalesce(max(length(trimmed)), 0)::INTEGER AS max_length, top_value, coalesce(uses, 0) AS top_count
FROM fields LEFT JOIN cells USING (field_no) LEFT JOIN tops USING (field_no)
GROUP BY ALL
