WITH bands AS (
    SELECT provider, adspacetype, floor(bid_price / 50) * 50 AS price_from,
           count(*) AS bids, count(*) FILTER (won) AS wins
    FROM archive
    WHERE bid AND bid_price > 0
    GROUP BY ALL
)
SELECT *, wins / bids AS win_rate, (sum(bids) OVER up_to)::BIGINT AS bids_up_to,
       (sum(wins) OVER up_to)::BIGINT AS wins_up_to,
       wins_up_to / nullif(sum(wins) OVER (PARTITION BY provider, adspacetype), 0) AS win_share_up_to
FROM bands
WINDOW up_to AS (PARTITION BY provider, adspacetype ORDER BY price_from)
