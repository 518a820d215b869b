count(*) AS records,
count(*) FILTER (bid) AS bids,
count(*) FILTER (won) AS wins,
count(*) FILTER (shown) AS shows,
count(*) FILTER (clicked) AS clicks,
coalesce(sum(payment), 0) AS payment,
coalesce(sum(cost), 0) AS cost
