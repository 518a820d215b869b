WITH totals AS (
    SELECT CASE grouping(advertisersid, adorderid, adcreativeid)
               WHEN 0 THEN 'creative' WHEN 1 THEN 'order' WHEN 3 THEN 'advertiser' ELSE 'total' END AS grain,
           advertisersid, adorderid, adcreativeid,
           coalesce(sum(isshowsum), 0)::BIGINT AS shows,
           coalesce(sum(isclicksum), 0)::BIGINT AS clicks,
           coalesce(sum(istakebidsum), 0)::BIGINT AS bids,
           coalesce(sum(issuccessbidsum), 0)::BIGINT AS wins,
           coalesce(sum(paymentsum), 0) AS payment, coalesce(sum(costsum), 0) AS cost
    FROM report_documents
    GROUP BY ROLLUP (advertisersid, adorderid, adcreativeid)
)
SELECT *, clicks / nullif(shows, 0) AS click_rate, wins / nullif(bids, 0) AS win_rate,
       1000 * payment / nullif(shows, 0) AS payment_per_mille,
       payment / nullif(clicks, 0) AS payment_per_click
FROM totals
