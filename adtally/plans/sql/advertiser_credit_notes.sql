WITH charges AS (
    SELECT advertisersid, reqdate, cost AS amount,
           CASE WHEN sessionid = '' THEN 'due'
                WHEN sessionid NOT IN (SELECT sessionid FROM archive WHERE won) THEN 'lost'
                WHEN record_id > min(record_id) OVER (PARTITION BY sessionid) THEN 'repeated'
                ELSE 'due' END AS standing
    FROM archive
    WHERE cost > 0
)
SELECT advertisersid, reqdate, count(*) AS charges, sum(amount) AS cost,
       coalesce(sum(amount) FILTER (standing = 'lost'), 0) AS lost_cost,
       coalesce(sum(amount) FILTER (standing = 'repeated'), 0) AS repeated_cost,
       coalesce(sum(amount) FILTER (standing = 'due'), 0) AS due_cost
FROM charges
GROUP BY ALL
