archive AS NOT MATERIALIZED (
    SELECT *, $meaning
    FROM (
        SELECT record_id,
               regexp_replace(coalesce(COLUMNS(* EXCLUDE record_id), ''),
                              '\A[\x00-\x20]+|[\x00-\x20]+\z', '', 'g') AS '\0'
        FROM ad_records
    )
),
checked_lines AS NOT MATERIALIZED (
    SELECT *, $meaning, $reason
    FROM (
        SELECT *, $fields
        FROM (
            SELECT *,
                   string_split(rtrim(line, ','), ',') AS tokens,
                   CAST(CASE WHEN tokens = [''] THEN 0 ELSE len(tokens) END AS INTEGER) AS field_count,
                   [regexp_replace(t, '\A[\x00-\x20]+|[\x00-\x20]+\z', '', 'g') FOR t IN tokens] AS parts
            FROM log_lines
        )
    )
),
pending AS NOT MATERIALIZED (
    SELECT * FROM checked_lines WHERE reason IS NULL AND NOT ends_with(file_name, '.done')
),
checked_messages AS NOT MATERIALIZED (
    SELECT *, $meaning, $reason
    FROM (
        SELECT *, $fields
        FROM (
            SELECT topic, partition_no, msg_offset, make_timestamp(epoch_us(arrived_at)) AS arrived_at,
                   string_split(rtrim(coalesce(msg_value, ''), ','), ',') AS tokens,
                   CASE WHEN tokens = [''] THEN 0 ELSE len(tokens) END AS field_count,
                   [regexp_replace(t, '\A[\x00-\x20]+|[\x00-\x20]+\z', '', 'g') FOR t IN tokens] AS parts
            FROM ad_messages
        )
    )
),
messages AS NOT MATERIALIZED (
    SELECT * FROM checked_messages WHERE reason IS NULL
),
timely_messages AS NOT MATERIALIZED (
    SELECT * FROM messages WHERE ts BETWEEN arrived_at - INTERVAL 2 HOUR AND arrived_at + INTERVAL 2 HOUR
),
report_documents AS NOT MATERIALIZED (
    SELECT doc_id, batch_id, make_timestamp(epoch_us(written_at)) AS written_at,
           advertisersid, adorderid, adcreativeid, reqdate, reqhour, coalesce(COLUMNS('.*sum'), 0) AS '\0'
    FROM stored_reports
),
dated_documents AS NOT MATERIALIZED (
    SELECT *, try_strptime(reqdate || ' ' || reqhour, '%Y%m%d %H') AS hour_start
    FROM report_documents
    WHERE strftime(hour_start, '%Y%m%d') = reqdate AND strftime(hour_start, '%H') = reqhour
),
responses AS NOT MATERIALIZED (
    -- DuckDB also takes NaN, Infinity and trailing commas, which strict JSON does not.
    SELECT fetch_id, make_timestamp(epoch_us(fetched_at)) AS fetched_at, body,
           CASE WHEN json_valid(body) THEN
               json_type(body) = 'OBJECT' AND NOT regexp_matches(
                   regexp_replace(body, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[]}]')
           ELSE false END AS good
    FROM margin_documents
),
response_margins AS NOT MATERIALIZED (
    SELECT fetch_id, fetched_at, member.key AS advertiser_id, try_cast(member.value AS DOUBLE) AS margin
    FROM responses, json_each(CASE WHEN good THEN body ELSE '{}' END) AS member
    QUALIFY row_number() OVER (PARTITION BY fetch_id, member.key ORDER BY member.id DESC) = 1
        AND member.type IN ('DOUBLE', 'BIGINT', 'UBIGINT')
)
