WITH bands AS (
    SELECT processnode,
           list_max([b FOR b IN [0, 10, 60, 600, 3600, 7200, 86400] IF arrived_at >= ts + to_seconds(b)])
               AS delay_from,
           count(*) AS records, count(*) FILTER (shown) AS shows, sum(cost) AS cost
    FROM messages
    WHERE ts IS NOT NULL
    GROUP BY ALL
)
SELECT *, sum(records) OVER (PARTITION BY processnode ORDER BY delay_from NULLS FIRST)
          / sum(records) OVER (PARTITION BY processnode) AS share_so_far
FROM bands
