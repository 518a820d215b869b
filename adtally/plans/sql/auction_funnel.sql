WITH auctions AS (
    SELECT arg_min(advertisersid, record_id) AS advertisersid, arg_min(adorderid, record_id) AS adorderid,
           bool_or(bid) AS b, bool_or(won) AS w, bool_or(shown) AS s, bool_or(clicked) AS c
    FROM archive
    WHERE sessionid <> ''
    GROUP BY sessionid
)
SELECT advertisersid, adorderid, count(*) AS auctions, count(*) FILTER (b) AS bid_auctions,
       count(*) FILTER (b AND w) AS won_auctions, count(*) FILTER (b AND w AND s) AS shown_auctions,
       count(*) FILTER (b AND w AND s AND c) AS clicked_auctions,
       count(*) FILTER (w AND NOT s) AS won_unshown, count(*) FILTER (c AND NOT s) AS clicked_unshown
FROM auctions
GROUP BY ALL
