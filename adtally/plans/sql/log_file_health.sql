SELECT file_name, count(*) AS lines, count(*) FILTER (reason IS NULL) AS accepted,
       count(*) FILTER (reason = 'short') AS short,
       count(*) FILTER (reason = 'short_45') AS short_45,
       count(*) FILTER (reason = 'bad_int') AS bad_int,
       count(*) FILTER (reason = 'bad_date') AS bad_date,
       count(*) FILTER (reason = 'bad_price') AS bad_price,
       accepted - count(DISTINCT parts[1:46]) FILTER (reason IS NULL) AS repeats,
       min(ts) FILTER (reason IS NULL) AS first_time,
       max(ts) FILTER (reason IS NULL) AS last_time
FROM checked_lines
GROUP BY file_name
