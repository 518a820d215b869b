WITH totals AS (
    SELECT advertisersid, reqdate, adorderid, adcreativeid, sum(isshowsum)::BIGINT AS shows,
           sum(isclicksum)::BIGINT AS clicks, sum(paymentsum) AS payment
    FROM dated_documents
    GROUP BY ALL
    HAVING shows <> 0
)
SELECT advertisersid, reqdate,
       (row_number() OVER (PARTITION BY advertisersid, reqdate
                           ORDER BY clicks DESC, shows, adorderid, adcreativeid))::INTEGER AS place,
       adorderid, adcreativeid, shows, clicks, payment, clicks / shows AS click_rate
FROM totals
QUALIFY place <= 3
