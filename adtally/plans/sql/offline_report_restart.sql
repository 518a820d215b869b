WITH firsts AS (
    SELECT row_key, min(file_name) AS file_name
    FROM (SELECT file_name, unnest([show_key, click_key]) AS row_key FROM pending)
    ANTI JOIN audience_keys USING (row_key)
    GROUP BY ALL
),
files AS (
    SELECT file_name,
           count(DISTINCT (advertisersid, adorderid, adcreativeid, reqdate, reqhour)) FILTER (reason IS NULL)
               AS documents,
           count(reason) AS quarantined,
           count(*) FILTER (reason IS NULL AND shown) AS isshowsum,
           count(*) FILTER (reason IS NULL AND clicked) AS isclicksum,
           coalesce(sum(cost) FILTER (reason IS NULL), 0) AS costsum
    FROM checked_lines
    WHERE NOT ends_with(file_name, '.done')
    GROUP BY ALL
)
SELECT *, (SELECT count(*) FROM firsts WHERE firsts.file_name = files.file_name) AS new_keys
FROM files
