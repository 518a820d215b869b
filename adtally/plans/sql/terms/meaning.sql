-- What the trimmed fields of a record stand for.
CASE WHEN regexp_full_match(requestmode, '[+-]?[0-9]+') THEN try_cast(requestmode AS INTEGER) END AS mode_no,
CASE WHEN regexp_full_match(adplatformproviderid, '[+-]?[0-9]+')
     THEN try_cast(adplatformproviderid AS INTEGER) END AS provider,
CASE WHEN regexp_full_match(adorderid, '[+-]?[0-9]+') THEN try_cast(adorderid AS INTEGER) END AS order_no,
CASE WHEN regexp_full_match(adcreativeid, '[+-]?[0-9]+')
     THEN try_cast(adcreativeid AS INTEGER) END AS creative_no,
CASE WHEN regexp_full_match(winprice, '[-+.0-9eE]*[.0-9]') AND isfinite(try_cast(winprice AS DOUBLE))
     THEN try_cast(winprice AS DOUBLE) END AS win_price,
CASE WHEN regexp_full_match(bidprice, '[-+.0-9eE]*[.0-9]') AND isfinite(try_cast(bidprice AS DOUBLE))
     THEN try_cast(bidprice AS DOUBLE) END AS bid_price,
CASE WHEN requestdate <> '' THEN substr(regexp_replace(requestdate, '[- ]', '', 'g'), 1, 8) END AS reqdate,
CASE WHEN requestdate <> '' THEN substr(regexp_replace(requestdate, '[- ]', '', 'g'), 9, 2) END AS reqhour,
CASE WHEN strftime(try_strptime(requestdate, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = requestdate
          AND length(requestdate) = 19
     THEN try_strptime(requestdate, '%Y-%m-%d %H:%M:%S') END AS ts,
CAST(ts AS DATE) AS day,
coalesce(iseffective = '1' AND mode_no = 2, false) AS shown,
coalesce(iseffective = '1' AND mode_no = 3, false) AS clicked,
iseffective = '1' AND requestmode = '2' AS audience_show,
iseffective = '1' AND requestmode = '3' AS audience_click,
coalesce(provider >= 100000 AND iseffective = '1' AND isbilling = '1' AND isbid = '1', false) AS bid,
coalesce(provider >= 100000 AND iseffective = '1' AND isbilling = '1' AND iswin = '1', false) AS won,
coalesce(bid AND order_no > 200000 AND creative_no > 200000, false) AS billable,
CASE WHEN billable AND win_price IS NOT NULL THEN win_price / 1000 ELSE 0 END AS cost,
greatest(cost, 0) AS payment,
'ASS' || advertisersid || adorderid || adcreativeid || uuid AS show_key,
'ASSClick' || advertisersid || adorderid || adcreativeid || uuid AS click_key
