"""Fetch and parse margin service responses: JSON objects that map advertiser ids to margins."""

from urllib.request import urlopen

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    btrim,
    col,
    concat,
    current_timestamp,
    from_json,
    get,
    lit,
    map_contains_key,
    map_keys,
    map_values,
    max_by,
    posexplode_outer,
    regexp_replace,
    size,
    struct,
    when,
    zip_with,
)

FETCH_ORDER = ("fetched_at", "fetch_id")
ENTRY_SCHEMA = (
    "fetched_at timestamp, fetch_id bigint, good boolean, advertiser_id string, margin double, "
    "problem string"
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'


def fetch_document(
    spark: SparkSession, location: str, timeout: float = 30
) -> DataFrame:
    """Fetch the current margin document from an HTTP URL or a file as a single-row DataFrame.

    An unreachable URL raises immediately, before the job writes any output.
    """
    if location.startswith(("http://", "https://")):
        with urlopen(location, timeout=timeout) as response:
            text = response.read().decode(errors="replace")
        body_df = spark.range(1, numPartitions=1).select(lit(text).alias("body"))
    else:
        body_df = spark.read.text(location, wholetext=True).toDF("body")
    fetch_id = lit(0).cast("bigint").alias("fetch_id")
    return body_df.select(fetch_id, current_timestamp().alias("fetched_at"), "body")


def parse_margin_entries(documents: DataFrame) -> DataFrame:
    """Return one row per document and `advertiser_id`, or a null-id row if a document has none.

    A document is `good` if its body is exactly one strict JSON object. For duplicate keys, the last
    value is used. `problem` flags unusable entries: `bad_body` for an invalid document, or
    `not_a_number` for a non-numeric value, which has a null `margin`.
    """
    members_df = _parse_json_members(documents).select(
        *FETCH_ORDER, "good", posexplode_outer("members").alias("position", "member")
    )
    entries_df = members_df.groupBy(*FETCH_ORDER, "good", "member.advertiser_id").agg(
        max_by("member.margin", "position").alias("margin")
    )
    is_non_numeric = col("advertiser_id").isNotNull() & col("margin").isNull()
    problem = when(~col("good"), "bad_body").when(is_non_numeric, "not_a_number")
    return entries_df.withColumn("problem", problem)


def filter_valid_margins(entries_df: DataFrame) -> DataFrame:
    """Return the entries with a non-null margin."""
    return entries_df.filter("margin IS NOT NULL")


def _parse_json_members(documents: DataFrame) -> DataFrame:
    """Add the `good` validity flag and, for valid bodies, the `members` in document order.

    Spark's parser ignores trailing content after the first value and treats the string "0.2" like
    the number. Both are handled by parsing a copy of the body with every string emptied: only real
    numbers remain numeric, and the body cannot spoof the end sentinel appended after it.
    """
    masked_body = regexp_replace("body", _JSON_STRING_PATTERN, '""')
    body_with_sentinel = concat(lit("["), masked_body, lit(', {"end": 0}]'))
    names, objects = col("names"), col("objects")
    is_single_object = (size(objects) == 2) & map_contains_key(get(objects, 1), "end")
    members = zip_with(names, map_values(get(objects, 0)), _parse_margin_member)
    return (
        documents.withColumns(
            {
                "names": map_keys(
                    from_json("body", "map<string, string>", _STRICT_JSON_OPTIONS)
                ),
                "objects": from_json(
                    body_with_sentinel,
                    "array<map<string, string>>",
                    _STRICT_JSON_OPTIONS,
                ),
            }
        )
        .withColumn("good", (names.isNotNull() & is_single_object).eqNullSafe(True))
        .withColumn("members", when(col("good"), members))
    )


def _parse_margin_member(name: Column, value: Column) -> Column:
    # The parser returns numbers that overflow a double as a quoted infinity.
    margin = btrim(value, lit('"')).try_cast("double")
    return struct(name.alias("advertiser_id"), margin.alias("margin"))
