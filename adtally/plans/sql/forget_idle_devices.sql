WITH active AS (SELECT DISTINCT uuid FROM archive WHERE uuid <> '' AND day >= DATE '2024-03-25'),
ads AS (
    SELECT DISTINCT unnest(['ASS', 'ASSClick']) || advertisersid || adorderid || adcreativeid AS prefix,
           '' NOT IN (advertisersid, adorderid, adcreativeid) AS complete
    FROM archive
),
endings AS (
    SELECT row_key, uuid, left(row_key, -length(uuid)) AS head
    FROM audience_keys JOIN active ON ends_with(row_key, uuid)
)
SELECT row_key, make_timestamp(epoch_us(written_at)) AS written_at
FROM audience_keys
WHERE row_key IN (SELECT prefix FROM ads)
   OR row_key IN (
       SELECT row_key FROM endings
       WHERE length(uuid) >= 12
          OR head IN (SELECT prefix FROM ads)
          OR NOT EXISTS (FROM ads WHERE complete AND starts_with(row_key, prefix)))
