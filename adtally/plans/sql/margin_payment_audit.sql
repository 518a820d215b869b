WITH priced AS (
    SELECT advertisersid, margin, cost,
           cost / (1 - coalesce(margin, cost)) AS coded, cost / (1 - coalesce(margin, 0)) AS corrected
    FROM archive LEFT JOIN advertiser_margins ON advertiser_id = advertisersid
    WHERE cost > 0 AND advertisersid <> ''
)
SELECT advertisersid, margin, count(*) AS records, sum(cost) AS cost,
       coalesce(sum(coded) FILTER (isfinite(coded)), 0) AS coded_payment,
       coalesce(sum(corrected) FILTER (isfinite(corrected)), 0) AS corrected_payment,
       count(*) FILTER (isinf(coded)) AS infinite_records, count(*) FILTER (coded < 0) AS negative_records
FROM priced
GROUP BY ALL
