WITH reached AS (
    SELECT advertisersid, uuid, count(*) OVER (PARTITION BY advertisersid) AS users
    FROM archive
    WHERE shown AND uuid <> '' AND advertisersid <> ''
    GROUP BY advertisersid, uuid
)
SELECT a.advertisersid AS advertiser_a, b.advertisersid AS advertiser_b,
       a.users AS users_a, b.users AS users_b, count(*) AS shared_users,
       count(*) / (a.users + b.users - count(*)) AS jaccard
FROM reached AS a JOIN reached AS b ON a.uuid = b.uuid AND a.advertisersid < b.advertisersid
GROUP BY 1, 2, 3, 4
