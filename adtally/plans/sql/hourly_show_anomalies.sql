WITH hours AS (
    SELECT advertisersid, reqdate, reqhour, hour_start, sum(isshowsum)::BIGINT AS shows
    FROM dated_documents
    GROUP BY ALL
)
SELECT h.advertisersid, h.reqdate, h.reqhour, h.shows, count(earlier.shows)::INTEGER AS active_hours,
       avg(coalesce(earlier.shows, 0)) AS baseline_mean, stddev_pop(coalesce(earlier.shows, 0)) AS baseline_sd,
       CASE WHEN count(DISTINCT coalesce(earlier.shows, 0)) > 1
            THEN (h.shows - baseline_mean) / baseline_sd END AS zscore
FROM (SELECT *, unnest(range(1, 25)) AS back FROM hours) AS h
LEFT JOIN hours AS earlier ON earlier.advertisersid = h.advertisersid
                          AND earlier.hour_start = h.hour_start - to_hours(back)
GROUP BY 1, 2, 3, 4
