WITH numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY requestdate = '', requestdate, sessionid, line) AS turn
    FROM pending
),
credits AS (
    SELECT min(turn) AS turn, arg_min(kind, turn) AS kind
    FROM (SELECT turn, unnest([show_key, click_key]) AS key, unnest(['show', 'click']) AS kind FROM numbered)
    WHERE key NOT IN (SELECT row_key FROM audience_keys)
    GROUP BY key
)
SELECT advertisersid, adorderid, adcreativeid, reqdate, reqhour, $eight_sums,
       count(*) FILTER (turn IN (SELECT turn FROM credits WHERE kind = 'show')) AS newaudiencesum,
       count(*) FILTER (turn IN (SELECT turn FROM credits WHERE kind = 'click')) AS newclickaudiencesum
FROM numbered
GROUP BY advertisersid, adorderid, adcreativeid, reqdate, reqhour
