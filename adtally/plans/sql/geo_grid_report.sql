WITH points AS (
    SELECT *, try_cast(lng AS DOUBLE) AS x, try_cast(lat AS DOUBLE) AS y
    FROM archive
    WHERE (shown OR clicked)
      AND regexp_full_match(lng, '[-+.0-9eE]*[.0-9]') AND regexp_full_match(lat, '[-+.0-9eE]*[.0-9]')
),
cells AS (
    SELECT floor(4 * x)::INTEGER AS cell_x, floor(4 * y)::INTEGER AS cell_y, count(*) FILTER (shown) AS shows,
           count(*) FILTER (clicked) AS clicks, count(DISTINCT nullif(uuid, '')) AS user_count
    FROM points
    WHERE x BETWEEN -180 AND 180 AND y BETWEEN -90 AND 90 AND NOT (x = 0 AND y = 0)
    GROUP BY ALL
)
SELECT own.*, sum(near.shows)::BIGINT AS area_shows, sum(near.clicks)::BIGINT AS area_clicks,
       sum(near.clicks) / nullif(sum(near.shows), 0) AS area_click_rate
FROM cells AS own
JOIN cells AS near ON abs(own.cell_x - near.cell_x) <= 1 AND abs(own.cell_y - near.cell_y) <= 1
GROUP BY ALL
