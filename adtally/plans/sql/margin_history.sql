WITH snapshots AS (
    SELECT fetch_id, row_number() OVER fetch_order AS turn, lead(fetched_at) OVER fetch_order AS next_at
    FROM responses
    WHERE good
    WINDOW fetch_order AS (ORDER BY fetched_at, fetch_id)
),
marked AS (
    SELECT *, coalesce(lag(turn) OVER own <> turn - 1 OR lag(margin) OVER own <> margin, true) AS begins
    FROM response_margins JOIN snapshots USING (fetch_id)
    WINDOW own AS (PARTITION BY advertiser_id ORDER BY turn)
)
SELECT advertiser_id, first(fetch_id ORDER BY turn) AS first_fetch_id, min(margin) AS margin,
       first(fetched_at ORDER BY turn) AS valid_from, last(next_at ORDER BY turn) AS valid_to,
       count(*) AS fetches
FROM (SELECT *, count(*) FILTER (begins) OVER (PARTITION BY advertiser_id ORDER BY turn) AS run FROM marked)
GROUP BY advertiser_id, run
