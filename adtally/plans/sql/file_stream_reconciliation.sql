WITH filed AS (
    SELECT DISTINCT parts[1:46] AS record, processnode, reqdate, reqhour, cost, 1 AS feed
    FROM checked_lines WHERE reason IS NULL
),
streamed AS (SELECT DISTINCT parts[1:46], processnode, reqdate, reqhour, cost, 2 FROM messages),
records AS (
    SELECT record, processnode, reqdate, reqhour, cost, sum(feed) AS feeds
    FROM (FROM filed UNION ALL FROM streamed)
    GROUP BY ALL
)
SELECT processnode, reqdate, reqhour, count(*) FILTER (feeds = 1) AS file_only,
       count(*) FILTER (feeds = 2) AS stream_only, count(*) FILTER (feeds = 3) AS in_both,
       coalesce(sum(cost) FILTER (feeds = 3), 0) AS cost_in_both
FROM records
GROUP BY ALL
