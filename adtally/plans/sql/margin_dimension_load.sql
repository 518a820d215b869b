SELECT fetch_id, advertiser_id, fetched_at, good, margin
FROM responses LEFT JOIN response_margins USING (fetch_id, fetched_at)
