SELECT report_name, report_key, count(*) AS records, count(*) FILTER (shown) AS shows,
       count(*) FILTER (clicked) AS clicks, sum(payment) AS payment, sum(cost) AS cost
FROM (
    SELECT *, unnest(['advertiser', 'hour', 'slot', 'pay_mode']) AS report_name,
           unnest([advertisersid, reqhour, adspacetype, paymode]) AS report_key
    FROM pending
)
GROUP BY ALL
