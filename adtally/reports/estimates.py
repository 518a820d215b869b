"""Sketch- and sample-based estimates of metrics that are expensive to compute exactly."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    count_if,
    date_add,
    explode,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from adtally.functions.keys import audience_id, audience_key
from adtally.functions.text import trimmed
from adtally.operators.bloom import probe_filter
from adtally.operators.records import from_columns, filter_without_pushdown
from adtally.operators.totals import build_metric_aggregates, roll_up, sum_columns
from adtally.reports.audience import USER_SHOW_FILTER, TIMED_USER_SHOW_FILTER
from adtally.reports.campaigns import AD_GRAINS
from adtally.schema import AD_KEYS, LOG_FIELDS

PRICE_QUANTILES = {"p25": 0.25, "p50": 0.5, "p90": 0.9, "p99": 0.99}

# 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
_REGISTER_BITS = 14
# The relative rank error of the quantiles is the inverse of this value.
_RANK_ACCURACY = 2000
# Keeps the frequent-items sketch's error below 0.05% of its total input count.
_MAX_ITEMS_TRACKED = 5000
_TASKS_PER_MERGE = 256


def build_user_sketch() -> Column:
    """Return an aggregate expression that builds a HyperLogLog sketch of the uuids."""
    return hll_sketch_agg("uuid", _REGISTER_BITS)


def estimate_reach_rollup(records: DataFrame) -> DataFrame:
    """Estimate reach at creative, order, advertiser and platform level from per-ad sketches."""
    shows = filter_without_pushdown(records, USER_SHOW_FILTER)
    ad_sketches = shows.groupBy(*AD_KEYS).agg(
        *build_metric_aggregates("shows"), build_user_sketch().alias("users")
    )
    reach = _estimate_reach(col("users")).alias("reach")
    return roll_up(ad_sketches, AD_GRAINS, *sum_columns("shows"), reach).filter(
        "shows > 0"
    )


def build_daily_sketches(records: DataFrame) -> DataFrame:
    """Compute the `shows` count and a `users` sketch per advertiser and day."""
    grouped = filter_without_pushdown(records, TIMED_USER_SHOW_FILTER).groupBy(
        "advertisersid", "day"
    )
    return grouped.agg(
        *build_metric_aggregates("shows"), build_user_sketch().alias("users")
    )


def estimate_rolling_reach(sketches: DataFrame, window_days: int = 7) -> DataFrame:
    """Estimate daily reach and trailing `window_days` reach using only the daily sketches."""
    is_current_day = col("ahead") == 0
    return (
        sketches.withColumn("ahead", explode(lit(list(range(window_days)))))
        .groupBy("advertisersid", date_add("day", "ahead").alias("day"))
        .agg(
            F.sum(when(is_current_day, col("shows"))).alias("shows"),
            _estimate_reach(when(is_current_day, col("users"))).alias("day_reach"),
            _estimate_reach(col("users")).alias("week_reach"),
        )
        .filter("shows IS NOT NULL")
    )


def estimate_price_quantiles(records: DataFrame) -> DataFrame:
    """Estimate clearing price quantiles per exchange and slot type."""
    quantiles = percentile_approx(
        "win_price", list(PRICE_QUANTILES.values()), _RANK_ACCURACY
    )
    return (
        filter_without_pushdown(records, "issuccessbid = 1 AND win_price > 0")
        .groupBy("provider", "adspacetype")
        .agg(
            *build_metric_aggregates("wins"),
            F.min("win_price").alias("min_price"),
            F.max("win_price").alias("max_price"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(PRICE_QUANTILES)
            ),
        )
    )


def find_heavy_hitters(
    records: DataFrame,
    fields: Sequence[str] = ("ip", "uuid", "appid"),
    min_share: float = 0.0045,
) -> DataFrame:
    """Find values that account for about `min_share` or more of a field's non-empty records.

    Only sketches are shuffled. They are merged in two stages so that no single task has to merge
    the sketches from every partition.
    """
    pairs = [
        struct(lit(name).alias("name"), col(name).alias("value")) for name in fields
    ]
    merge_group = floor(spark_partition_id() / _TASKS_PER_MERGE).alias("merger")
    values = records.select(merge_group, inline(array(pairs))).filter("value != ''")
    max_items = lit(_MAX_ITEMS_TRACKED)
    # Request twice as many values as can reach `min_share`, to allow for sketch error.
    top_items = call_function(
        "approx_top_k_estimate", "sketch", lit(math.ceil(2 / min_share))
    )
    return (
        values.groupBy(col("name").alias("field_name"), "merger")
        .agg(
            count("*").alias("field_total"),
            call_function("approx_top_k_accumulate", "value", max_items).alias(
                "sketch"
            ),
        )
        .groupBy("field_name")
        .agg(
            *sum_columns("field_total"),
            call_function("approx_top_k_combine", "sketch", max_items).alias("sketch"),
        )
        .select(
            "field_name",
            inline(top_items).alias("field_value", "records"),
            "field_total",
        )
        .filter(col("records") >= min_share * col("field_total"))
    )


def new_audience(records: DataFrame, state_filter: DataFrame) -> DataFrame:
    """Count each ad's distinct show keys and those definitely not in the state's Bloom filter."""
    keys = records.select(
        *AD_KEYS, audience_key("show", audience_id()).alias("row_key")
    ).distinct()
    new_key_count = count_if(~col("maybe_present"))
    return (
        probe_filter(keys, "row_key", state_filter)
        .groupBy(*AD_KEYS)
        .agg(count("*").alias("audience"), new_key_count.alias("new_audience"))
    )


def sample_user_panel(raw_records: DataFrame, num_buckets: int = 10) -> DataFrame:
    """Return all records for about 1 in `num_buckets` devices, sampled deterministically by uuid hash.

    Takes untrimmed records so that only the sampled rows are fully parsed.
    """
    sample_key = col("drawn_by")
    is_sampled = (sample_key != "") & (pmod(xxhash64(sample_key), num_buckets) == 0)
    panel = from_columns(
        filter_without_pushdown(
            raw_records.withColumn("drawn_by", trimmed(col("uuid"))), is_sampled
        )
    )
    return panel.select("record_id", *LOG_FIELDS, lit(num_buckets).alias("weight"))


def _estimate_reach(sketches: Column) -> Column:
    return hll_sketch_estimate(hll_union_agg(sketches))
