SELECT advertisersid, advertiser_id, count(*) AS records, sum(cost) AS cost,
       sum(cost / (1 - cost)) AS payment, sum(cost / (1 - margin)) AS due_payment
FROM archive
JOIN advertiser_margins ON advertiser_id = try_cast(advertisersid AS INTEGER)::VARCHAR
WHERE cost > 0 AND margin IS NOT NULL AND regexp_full_match(advertisersid, '[+-]?[0-9]+')
  AND advertisersid NOT IN (SELECT advertiser_id FROM advertiser_margins WHERE margin IS NOT NULL)
GROUP BY ALL
