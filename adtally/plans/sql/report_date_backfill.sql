WITH dates AS (SELECT unnest(['20240329', '20240330', '20240331']) AS reqdate)
SELECT reqdate, advertisersid, doc_id IS NULL AS restated, count(*) AS documents, $merged_sums
FROM (
    FROM report_documents ANTI JOIN dates USING (reqdate)
    UNION ALL BY NAME
    SELECT advertisersid, adorderid, adcreativeid, reqdate, reqhour, $eight_sums
    FROM archive SEMI JOIN dates USING (reqdate)
    GROUP BY ALL
)
GROUP BY ALL
