"""Unoptimised DuckDB SQL reference implementations of two corpus queries.

The other operators depend on a fitted model or on XXH64, which DuckDB does not support.
"""

REPEATED_PASSAGES = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
places AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
),
passages AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS passage, count(*) OVER ahead AS width
    FROM places
    WINDOW ahead AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
),
counted AS (
    SELECT row_no, place, word, width = 35 AND count(*) OVER (PARTITION BY passage) > 1 AS recurs
    FROM passages
),
covered AS (
    SELECT *, bool_or(recurs) OVER (PARTITION BY row_no ORDER BY place ROWS 34 PRECEDING) AS removed
    FROM counted
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM texts LEFT JOIN covered USING (row_no)
GROUP BY row_no, doc_id
"""

_NORMALISED_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
)"""

BENCHMARK_CONTAMINATION = f"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, {_NORMALISED_WORDS_SQL} AS words FROM documents
),
items AS (
    SELECT coalesce(item_id::VARCHAR, '') AS item_id, {_NORMALISED_WORDS_SQL} AS words,
        least(len(words), 13) AS width
    FROM benchmark
),
item_windows AS (
    SELECT DISTINCT item_id, width, words[place : place + width - 1] AS passage
    FROM (SELECT *, unnest(generate_series(1, len(words) - width + 1)) AS place FROM items)
    WHERE width > 0
),
places AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
),
text_windows AS (
    SELECT *, list(word) OVER ahead AS onward
    FROM places
    WINDOW ahead AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
),
beginnings AS (
    SELECT *, unnest((SELECT list(DISTINCT width) FROM item_windows)) AS taken FROM text_windows
),
hits AS (
    SELECT row_no, item_id, unnest(range(place, place + width)) AS hit
    FROM beginnings JOIN item_windows ON onward[1 : taken] = passage
)
SELECT doc_id, any_value(size) AS n_words, count(DISTINCT hit) AS n_hit,
    count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT row_no, doc_id, len(words) AS size FROM texts) LEFT JOIN hits USING (row_no)
GROUP BY row_no, doc_id
"""
