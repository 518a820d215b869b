WITH wins AS (
    SELECT translate(cur, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS currency,
           reqdate, win_price, try_cast(rate AS DOUBLE) AS factor, try_cast(cnywinprice AS DOUBLE) AS cny,
           coalesce(win_price IS NOT NULL AND isfinite(factor) AND isfinite(cny)
                    AND regexp_full_match(rate, '[-+.0-9eE]*[.0-9]')
                    AND regexp_full_match(cnywinprice, '[-+.0-9eE]*[.0-9]'), false) AS readable
    FROM archive
    WHERE won
),
counted AS (SELECT *, count(*) OVER (PARTITION BY currency, reqdate, readable, factor) AS uses FROM wins)
SELECT currency AS cur, reqdate, count(*) AS wins, count(*) FILTER (NOT readable) AS unreadable,
       count(*) FILTER (readable AND abs(win_price * factor - cny) > 0.01) AS mismatched,
       first(factor ORDER BY uses DESC, factor) FILTER (readable) AS usual_rate,
       coalesce(sum(cny / 1000) FILTER (readable), 0) AS logged_cny,
       coalesce(sum(win_price) FILTER (readable) * usual_rate / 1000, 0) AS restated_cny
FROM counted
GROUP BY currency, reqdate
