SELECT advertisersid, adorderid, adcreativeid, reqdate, reqhour, $merged_sums,
       CASE WHEN count(doc_id) = 0 THEN 'inserted' WHEN count(doc_id) < count(*) THEN 'updated'
            ELSE 'kept' END AS outcome
FROM (
    FROM report_documents
    UNION ALL BY NAME
    SELECT advertisersid, adorderid, adcreativeid, reqdate, reqhour, $eight_sums FROM pending GROUP BY ALL
)
GROUP BY ALL
