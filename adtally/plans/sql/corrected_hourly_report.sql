WITH split AS (
    SELECT [regexp_replace(t, '\A[\x00-\x20]+|[\x00-\x20]+\z', '', 'g') FOR t IN string_split(line, ',')]
               AS parts
    FROM log_lines
    WHERE NOT ends_with(file_name, '.done')
),
checked AS (SELECT *, $meaning, $reason FROM (SELECT len(parts) AS field_count, $fields FROM split)),
priced AS (
    SELECT * REPLACE (
               CASE WHEN cost <= 0 THEN 0 WHEN margin = 1 THEN CAST('Infinity' AS DOUBLE)
                    ELSE cost / (1 - coalesce(margin, 0)) END AS payment),
           row_number() OVER (
               PARTITION BY advertisersid, adorderid, adcreativeid, uuid, audience_show, audience_click
               ORDER BY requestdate = '', requestdate) AS turn
    FROM checked LEFT JOIN advertiser_margins ON advertiser_id = advertisersid AND advertiser_id <> ''
    WHERE coalesce(reason, 'bad_price') = 'bad_price'
      AND (requestdate = '' OR strftime(try_strptime(reqdate || ' ' || reqhour, '%Y%m%d %H'), '%Y%m%d%H')
                               = reqdate || reqhour)
)
SELECT advertisersid, adorderid, adcreativeid, reqdate, reqhour, $eight_sums,
       count(*) FILTER (turn = 1 AND audience_show) AS newaudiencesum,
       count(*) FILTER (turn = 1 AND audience_click) AS newclickaudiencesum
FROM priced
GROUP BY ALL
