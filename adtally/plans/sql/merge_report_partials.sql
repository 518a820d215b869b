SELECT advertisersid, adorderid, adcreativeid, reqdate, reqhour, $merged_sums,
       count(*) AS documents, max(written_at) AS last_written_at
FROM report_documents
GROUP BY ALL
