WITH resplit AS (
    SELECT reason AS standard,
           [regexp_replace(t, '\A[\x00-\x20]+|[\x00-\x20]+\z', '', 'g') FOR t IN string_split(line, ',')]
               AS parts
    FROM checked_lines
    WHERE NOT ends_with(file_name, '.done')
),
rechecked AS (
    SELECT *, $meaning, $reason FROM (SELECT standard, len(parts) AS field_count, $fields FROM resplit)
),
judged AS (
    SELECT *, CASE WHEN reason <> 'bad_price' THEN reason
                   WHEN strftime(try_strptime(reqdate || ' ' || reqhour, '%Y%m%d %H'), '%Y%m%d%H')
                        IS DISTINCT FROM reqdate || reqhour THEN 'bad_date' END AS corrected
    FROM rechecked
)
SELECT advertisersid, CASE WHEN corrected IS NULL THEN 'gained' ELSE 'lost' END AS change,
       coalesce(standard, corrected) AS reason, count(*) AS records, count(*) FILTER (shown) AS shows,
       count(*) FILTER (clicked) AS clicks, sum(cost) AS cost
FROM judged
WHERE (standard IS NULL) <> (corrected IS NULL)
GROUP BY 1, 2, 3
