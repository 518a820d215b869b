WITH viewers AS (
    SELECT advertisersid, adorderid, adcreativeid, uuid, bool_or(clicked) AS has_clicked
    FROM archive
    WHERE uuid <> ''
    GROUP BY ALL
    HAVING bool_or(shown)
), ads AS (
    SELECT advertisersid, adorderid, adcreativeid,
           count(*) AS user_count, count(*) FILTER (has_clicked) AS clicking_users
    FROM viewers
    GROUP BY ALL
), compared AS (
    SELECT a.*, sum(b.user_count) AS other_users, sum(b.clicking_users) AS other_clickers
    FROM ads AS a
    LEFT JOIN ads AS b
           ON b.advertisersid = a.advertisersid AND b.adorderid = a.adorderid AND b.adcreativeid <> a.adcreativeid
    GROUP BY ALL
), pooled AS (
    SELECT *, (clicking_users + other_clickers) / (user_count + other_users) AS p FROM compared
)
SELECT advertisersid, adorderid, adcreativeid, user_count, clicking_users,
       clicking_users / user_count AS click_share,
       other_clickers / other_users AS others_click_share,
       (click_share - others_click_share)
           / nullif(sqrt(p * (1 - p) * (1 / user_count + 1 / other_users)), 0) AS zscore,
       CASE WHEN zscore >= 2.58 THEN 'better' WHEN zscore <= -2.58 THEN 'worse' ELSE 'undecided' END AS verdict
FROM pooled
