WITH running AS (
    SELECT DISTINCT unnest(['ASS', 'ASSClick']) || advertisersid || adorderid || adcreativeid AS prefix,
           '' NOT IN (advertisersid, adorderid, adcreativeid) AS complete,
           CASE WHEN complete THEN '' ELSE uuid END AS device
    FROM archive
    WHERE day >= DATE '2024-03-25'
)
SELECT row_key, make_timestamp(epoch_us(written_at)) AS written_at,
       row_key NOT IN (SELECT prefix || device FROM running)
       AND NOT EXISTS (FROM running WHERE complete AND starts_with(row_key, prefix)) AS retired
FROM audience_keys
