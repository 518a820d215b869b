WITH records AS (
    SELECT $field_names FROM checked_lines WHERE reason IS NULL
    UNION
    SELECT $field_names FROM messages
)
SELECT advertisersid, adorderid, adcreativeid, reqdate, reqhour, $eight_sums
FROM (SELECT *, $meaning FROM records)
GROUP BY ALL
