WITH slots AS (
    SELECT *, day_start + to_hours(hour) AS hour_start
    FROM (SELECT DISTINCT advertisersid, adorderid, date_trunc('day', hour_start) AS day_start
          FROM dated_documents), range(24) AS hours(hour)
),
paid AS (
    SELECT advertisersid, adorderid, day_start, hour_start, coalesce(sum(paymentsum), 0) AS payment
    FROM slots LEFT JOIN dated_documents USING (advertisersid, adorderid, hour_start)
    GROUP BY ALL
),
running AS (
    SELECT *,
           sum(payment) OVER (PARTITION BY advertisersid, adorderid, day_start ORDER BY hour_start) AS today,
           sum(payment) OVER (PARTITION BY advertisersid, adorderid ORDER BY hour_start) AS lifetime
    FROM paid
)
SELECT r.advertisersid, r.adorderid, strftime(r.hour_start, '%Y%m%d') AS reqdate,
       strftime(r.hour_start, '%H') AS reqhour, r.payment, r.today AS day_to_date, r.lifetime,
       earlier.today AS previous_day_to_date
FROM running AS r
LEFT JOIN running AS earlier ON earlier.advertisersid = r.advertisersid AND earlier.adorderid = r.adorderid
                            AND earlier.hour_start = r.hour_start - INTERVAL 24 HOUR
