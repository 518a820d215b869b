WITH bids AS (
    SELECT provider, adspacetype, won, CASE WHEN won THEN win_price ELSE bid_price END AS price,
           translate(cur, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS cur
    FROM archive
    WHERE bid
), bands AS (
    SELECT provider, adspacetype, cur, price - price % 50 AS price_from,
           count(*) FILTER (won) AS cleared, count(*) FILTER (NOT won) AS outbid
    FROM bids
    WHERE price > 0
    GROUP BY ALL
), risks AS (
    SELECT *, sum(cleared + outbid) OVER (
        PARTITION BY provider, adspacetype, cur ORDER BY price_from DESC)::BIGINT AS at_risk
    FROM bands
)
SELECT *,
       sum(cleared) OVER up_to / nullif(sum(cleared) OVER (PARTITION BY provider, adspacetype, cur), 0) AS seen_share,
       1 - product(1 - cleared / (at_risk - outbid / 2)) OVER up_to AS win_chance
FROM risks
WINDOW up_to AS (PARTITION BY provider, adspacetype, cur ORDER BY price_from)
