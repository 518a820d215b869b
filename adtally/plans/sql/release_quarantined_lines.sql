WITH resplit AS (
    SELECT [regexp_replace(t, '\A[\x00-\x20]+|[\x00-\x20]+\z', '', 'g') FOR t IN string_split(line, ',')]
               AS parts
    FROM checked_lines
    WHERE reason IS NOT NULL
),
rechecked AS (SELECT *, $meaning, $reason FROM (SELECT len(parts) AS field_count, $fields FROM resplit))
SELECT advertisersid, adorderid, adcreativeid, reqdate, reqhour, $eight_sums
FROM rechecked
WHERE coalesce(reason, 'bad_price') = 'bad_price'
  AND strftime(try_strptime(reqdate || ' ' || reqhour, '%Y%m%d %H'), '%Y%m%d%H')
      IS NOT DISTINCT FROM reqdate || reqhour
GROUP BY ALL
