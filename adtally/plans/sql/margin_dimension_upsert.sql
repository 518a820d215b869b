WITH fetched AS (
    FROM response_margins
    QUALIFY row_number() OVER (PARTITION BY advertiser_id ORDER BY fetched_at DESC, fetch_id DESC) = 1
)
SELECT advertiser_id, coalesce(fetched.margin, old.margin) AS margin, old.margin AS old_margin, fetch_id,
       CASE WHEN old.advertiser_id IS NULL THEN 'inserted'
            WHEN coalesce(fetched.margin, old.margin) IS DISTINCT FROM old.margin THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM advertiser_margins AS old FULL JOIN fetched USING (advertiser_id)
