"""The hourly ad report: sums per advertiser, order, creative, date and hour."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, zeroifnull

from adtally.functions.keys import record_digest
from adtally.functions.money import gross_up_cost
from adtally.operators.first_seen import kind_indicator
from adtally.operators.joins import lookup_join
from adtally.operators.totals import sum_columns
from adtally.rules import STANDARD_RULES, ParsingRules
from adtally.schema import GROUP_KEYS, MEASURES, NEW_AUDIENCE_FLAGS, SUM_COLUMNS


def aggregate_hourly(records_df: DataFrame, *extra_keys: Column | str) -> DataFrame:
    """Build report documents by summing the eight measures per `extra_keys` and `GROUP_KEYS`."""
    return records_df.groupBy(*extra_keys, *GROUP_KEYS).agg(
        *(F.sum(name).alias(f"{name}sum") for name in MEASURES)
    )


def aggregate_hourly_distinct(records_df: DataFrame) -> DataFrame:
    """Deduplicate records parsed from log lines and aggregate them into report documents."""
    return aggregate_hourly(
        records_df.select(record_digest(), *GROUP_KEYS, *MEASURES).distinct()
    )


def with_margin(records_df: DataFrame, margins_df: DataFrame) -> DataFrame:
    """Add `margin` from `margins_df` by advertiser id, using 0 for records with an empty id."""
    lookup_df = margins_df.select(col("advertiser_id").alias("advertisersid"), "margin")
    margin = when(col("advertisersid") == "", 0.0).otherwise(col("margin"))
    return lookup_join(records_df, lookup_df, ["advertisersid"]).withColumn(
        "margin", margin
    )


def apply_margins(
    records_df: DataFrame, margins_df: DataFrame, rules: ParsingRules = STANDARD_RULES
) -> DataFrame:
    """Set each record's `payment` to its cost grossed up by the advertiser's margin."""
    payment = gross_up_cost(col("cost"), col("margin"), rules)
    return (
        with_margin(records_df, margins_df)
        .withColumn("payment", payment)
        .drop("margin")
    )


def with_new_audience(
    documents_df: DataFrame, first_occurrences_df: DataFrame, *extra_keys: str
) -> DataFrame:
    """Sum the documents per group and add new-audience counts for each event kind.

    A union followed by an aggregation avoids a join and groups null dates like any other value.
    """
    keys = [*extra_keys, *GROUP_KEYS]
    indicators = {
        f"{flag}sum": kind_indicator(kind) for kind, flag in NEW_AUDIENCE_FLAGS.items()
    }
    combined_df = documents_df.select(*keys, *SUM_COLUMNS).unionByName(
        first_occurrences_df.withColumns(indicators).select(*keys, *indicators),
        allowMissingColumns=True,
    )
    return combined_df.groupBy(keys).agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in (*SUM_COLUMNS, *indicators))
    )


def merge_partials(
    documents_df: DataFrame, group_keys: Sequence[str] = GROUP_KEYS, *extra_aggs: Column
) -> DataFrame:
    """Sum the partial aggregates appended per file or micro-batch, and compute any `extra_aggs`."""
    return documents_df.groupBy(*group_keys).agg(
        *sum_columns(*SUM_COLUMNS), *extra_aggs
    )
