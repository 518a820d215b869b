WITH last_response AS (SELECT * FROM responses ORDER BY fetched_at DESC, fetch_id DESC LIMIT 1),
margins AS (SELECT advertiser_id, margin FROM response_margins JOIN last_response USING (fetch_id)),
priced AS (
    SELECT * REPLACE (
        CASE WHEN cost <= 0 THEN 0
             WHEN advertisersid = '' OR NOT EXISTS (FROM last_response WHERE good) THEN cost
             WHEN coalesce(margin, cost) = 1 THEN CAST('Infinity' AS DOUBLE)
             ELSE cost / (1 - coalesce(margin, cost)) END AS payment)
    FROM pending LEFT JOIN margins ON advertiser_id = advertisersid
)
SELECT advertisersid, adorderid, adcreativeid, reqdate, reqhour, $eight_sums
FROM priced
GROUP BY ALL
