WITH received AS (
    SELECT 'batch' AS job, pending.*, coalesce(epoch_us(modified_at), 9223372036854775807) AS came_in
    FROM pending LEFT JOIN log_files USING (file_name)
    UNION ALL BY NAME
    SELECT 'stream' AS job, *, epoch_us(arrived_at) AS came_in FROM messages
),
in_force AS (
    SELECT came_in, fetch_id, good
    FROM (SELECT DISTINCT came_in FROM received) JOIN responses ON epoch_us(fetched_at) <= came_in
    QUALIFY row_number() OVER (PARTITION BY came_in ORDER BY fetched_at DESC, fetch_id DESC) = 1
),
priced AS (
    SELECT received.* REPLACE (
        CASE WHEN cost <= 0 THEN 0
             WHEN advertisersid = '' OR good IS NOT TRUE THEN cost
             WHEN coalesce(margin, cost) = 1 THEN CAST('Infinity' AS DOUBLE)
             ELSE cost / (1 - coalesce(margin, cost)) END AS payment)
    FROM received
    LEFT JOIN in_force USING (came_in)
    LEFT JOIN response_margins AS margins
        ON margins.fetch_id = in_force.fetch_id AND advertiser_id = advertisersid
)
SELECT job, file_name, advertisersid, adorderid, adcreativeid, reqdate, reqhour, $eight_sums
FROM priced
GROUP BY ALL
