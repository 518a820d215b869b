WITH parsed AS (
    SELECT make_timestamp(epoch_us(written_at))::DATE AS day,
           CASE WHEN starts_with(row_key, 'ASSClick') THEN 'click' ELSE 'show' END AS kind,
           substr(row_key, CASE WHEN kind = 'click' THEN 9 ELSE 4 END) AS audience
    FROM audience_keys
)
SELECT own.day, own.kind, count(*) AS key_count, count(*) - count(other.kind) AS unpaired
FROM parsed AS own
LEFT JOIN (SELECT DISTINCT audience, kind FROM parsed) AS other
       ON other.audience = own.audience AND other.kind <> own.kind
GROUP BY ALL
