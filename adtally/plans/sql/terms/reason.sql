-- The first fault of a line.
CASE
    WHEN field_count = 45 THEN 'short_45'
    WHEN field_count < 45 THEN 'short'
    WHEN requestmode <> '' AND mode_no IS NULL THEN 'bad_int'
    WHEN adplatformproviderid <> '' AND provider IS NULL THEN 'bad_int'
    WHEN length(reqdate || reqhour) < 10 THEN 'bad_date'
    WHEN provider >= 100000 AND adorderid <> '' AND adcreativeid <> ''
         AND (order_no IS NULL OR (order_no > 200000 AND creative_no IS NULL)) THEN 'bad_int'
    WHEN billable AND win_price IS NULL THEN 'bad_price'
END AS reason
