SELECT provider, reqdate, count(*) FILTER (bid) AS bids, count(*) FILTER (won) AS wins,
       wins / nullif(bids, 0) AS win_rate, sum(cost) AS cost, count(*) FILTER (priced) AS priced_wins,
       median(win_price) FILTER (priced) AS median_win_price,
       sum(win_price) FILTER (priced) / sum(bid_price) FILTER (priced) AS price_to_bid
FROM (SELECT *, won AND bid_price > 0 AND win_price > 0 AS priced FROM archive WHERE bid OR won)
GROUP BY provider, reqdate
