WITH RECURSIVE links AS MATERIALIZED (
    FROM (SELECT DISTINCT uuid, ip FROM archive WHERE uuid <> '' AND ip <> '')
    QUALIFY count(*) OVER (PARTITION BY ip) <= 20 AND count(*) OVER (PARTITION BY uuid) <= 20
),
reachable(uuid, other) AS (
    SELECT DISTINCT uuid, uuid FROM archive WHERE uuid <> ''
    UNION
    SELECT reachable.uuid, theirs.uuid
    FROM reachable JOIN links AS ours ON ours.uuid = other JOIN links AS theirs ON theirs.ip = ours.ip
)
SELECT uuid, min(other) AS household_id, count(*) AS household_size
FROM reachable
GROUP BY ALL
