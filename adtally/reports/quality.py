"""Data quality reports: pending files, field profiles, duplicates and feed reconciliation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    get,
    is_valid_utf8,
    length,
    lit,
    octet_length,
    posexplode,
    split,
    when,
    zeroifnull,
)

from adtally.functions.keys import record_digest
from adtally.functions.text import trimmed
from adtally.operators.ranking import with_global_row_number
from adtally.operators.records import with_derived_columns
from adtally.operators.totals import most_frequent, sum_if, sum_columns
from adtally.schema import LOG_FIELDS
from adtally.sources.log_folder import is_pending

# The ASCII unit separator. Unlike a comma, it rarely appears in field values.
_SEPARATOR = "\x1f"


def build_file_listing(files_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Return the status, size and, if pending, processing order of every file in either input."""
    sizes_df = lines_df.groupBy("file_name").agg(
        count("*").alias("lines"), F.sum(octet_length("line") + 1).alias("bytes")
    )
    pending = is_pending(col("file_name"))
    return with_global_row_number(
        files_df.join(sizes_df, "file_name", "full"), [~pending, "file_name"]
    ).select(
        "file_name",
        when(pending, "pending").otherwise("done").alias("status"),
        "modified_at",
        zeroifnull("lines").alias("line_count"),
        zeroifnull("bytes").alias("byte_count"),
        when(pending, col("place")).alias("run_order"),
    )


def profile_fields(raw_df: DataFrame) -> DataFrame:
    """Profile each field of untrimmed records: missing and padded values, max length and mode."""
    raw_value, value = col("logged"), col("value")
    exploded_df = raw_df.select(
        posexplode(array(*LOG_FIELDS)).alias("field_no", "logged")
    )
    value_counts_df = (
        exploded_df.withColumn("value", trimmed(raw_value))
        .groupBy("field_no", "value")
        .agg(
            count(raw_value).alias("present"),
            count_if(raw_value.isNull()).alias("null_count"),
            count_if(octet_length(raw_value) > octet_length(value)).alias(
                "padded_count"
            ),
        )
    )
    profile_df = value_counts_df.groupBy("field_no").agg(
        *sum_columns("null_count"),
        sum_if(value == "", "present").alias("empty_count"),
        *sum_columns("padded_count"),
        count_if(value != "").alias("distinct_count"),
        F.max(length(value)).alias("max_length"),
        most_frequent(when(value != "", value), "present").alias("top_value"),
        F.max(when(value != "", col("present"))).alias("top_count"),
    )
    fields_df = raw_df.sparkSession.tvf.posexplode(lit(list(LOG_FIELDS)))
    named_profile_df = fields_df.toDF("field_no", "field_name").join(
        profile_df, "field_no", "left"
    )
    return named_profile_df.select("field_name", *profile_df.columns).fillna(0)


def reconcile_feeds(file_df: DataFrame, stream_df: DataFrame) -> DataFrame:
    """Count distinct records found in only one feed or in both, per collector and hour."""
    group_keys = ("processnode", "reqdate", "reqhour")
    in_file = col("filed")
    in_stream = col("streamed")

    def tag_source(records_df: DataFrame, is_file_feed: bool) -> DataFrame:
        digest = record_digest().alias("digest")
        return records_df.select(
            digest, *group_keys, "cost", lit(is_file_feed).alias("filed")
        )

    return (
        tag_source(file_df, True)
        .union(tag_source(stream_df, False))
        .groupBy("digest", *group_keys, "cost")
        .agg(bool_or(in_file).alias("filed"), bool_or(~in_file).alias("streamed"))
        .groupBy(*group_keys)
        .agg(
            count_if(~in_stream).alias("file_only"),
            count_if(~in_file).alias("stream_only"),
            count_if(in_file & in_stream).alias("in_both"),
            sum_if(in_file & in_stream, "cost").alias("cost_in_both"),
        )
    )


def deduplicate_records(records_df: DataFrame) -> DataFrame:
    """Deduplicate records, keeping the smallest id, and add `copies` and `excess_cost`."""
    deduplicated_df = (
        _pack_fields(records_df)
        .groupBy("text", "fields")
        .agg(F.min("record_id").alias("record_id"), count("*").alias("copies"))
        .withColumn("fields", coalesce("fields", split("text", _SEPARATOR)))
    )
    fields = (
        get("fields", position).alias(name) for position, name in enumerate(LOG_FIELDS)
    )
    duplicate_count = col("copies") - 1
    excess_cost = when(duplicate_count > 0, duplicate_count * col("cost")).otherwise(
        0.0
    )
    return with_derived_columns(
        deduplicated_df.select("record_id", "copies", *fields)
    ).select("record_id", *LOG_FIELDS, "copies", excess_cost.alias("excess_cost"))


def _pack_fields(records_df: DataFrame) -> DataFrame:
    """Pack each record's fields into a delimited `text` column, falling back to a `fields` array.

    Spark adds eight bytes plus padding to every column or array element, which exceeds the size of
    most fields. The array is therefore used only when the text would not round-trip: when a field
    is null or contains the separator or invalid UTF-8.
    """
    packed_df = records_df.select("record_id", array(*LOG_FIELDS).alias("fields"))
    packed_df = packed_df.withColumn("text", concat_ws(_SEPARATOR, "fields"))
    has_separator = concat_ws("", "fields").contains(_SEPARATOR)
    # With no match, array_contains returns null instead of false if the array contains a null.
    has_null = array_contains("fields", _SEPARATOR).isNull()
    can_round_trip = is_valid_utf8("text") & ~has_separator & ~has_null
    return packed_df.withColumn("splits_back", can_round_trip).select(
        "record_id",
        when(col("splits_back"), col("text")).alias("text"),
        when(~col("splits_back"), col("fields")).alias("fields"),
    )
