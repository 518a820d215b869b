"""Click attribution and detection of bot-like click bursts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    struct,
    timestamp_seconds,
    when,
    zeroifnull,
)

from adtally.functions.times import DAY
from adtally.operators.joins import lookup_join
from adtally.operators.records import filter_without_pushdown
from adtally.operators.runs import sessionize_events
from adtally.operators.totals import sum_columns
from adtally.operators.trailing import add_rolling_counts
from adtally.rules import CLICK_MODE
from adtally.schema import AD_KEYS
from adtally.session import materialize


def attribute_last_touch(records: DataFrame, lookback_seconds: int = DAY) -> DataFrame:
    """Attribute each click to the last impression for its ad and device within `lookback_seconds`."""
    user_ad_keys = ["uuid", *AD_KEYS]
    # Seconds with only clicks are kept as zero-event rows so they get a rolling impression count.
    counts_per_second = (
        filter_without_pushdown(
            records, "isshow + isclick > 0 AND uuid != '' AND epoch IS NOT NULL"
        )
        .groupBy(*user_ad_keys, "epoch")
        .agg(
            F.sum("isshow").alias("events"),
            F.max(when(col("isshow") == 1, col("record_id"))).alias("show_id"),
            F.max("isclick").alias("clicked"),
        )
        .withColumn("last_show", when(col("events") > 0, struct("epoch", "show_id")))
    )
    last_touches = materialize(
        add_rolling_counts(
            counts_per_second, user_ad_keys, lookback_seconds + 1, latest="last_show"
        )
        .filter("clicked = 1 AND in_span > 0")
        .select(
            *user_ad_keys,
            "epoch",
            "in_span",
            col("latest.show_id").alias("show_record_id"),
            (col("epoch") - col("latest.epoch")).alias("delay_seconds"),
        )
    )
    clicks = records.filter("isclick = 1").select("record_id", *user_ad_keys, "epoch")
    return lookup_join(clicks, last_touches, [*user_ad_keys, "epoch"]).select(
        col("record_id").alias("click_record_id"),
        "advertisersid",
        "uuid",
        zeroifnull("in_span").alias("candidates"),
        "show_record_id",
        "delay_seconds",
    )


def detect_click_bursts(
    records: DataFrame, gap_seconds: int = 10, min_attempts: int = 5
) -> DataFrame:
    """Find bursts of at least `min_attempts` click attempts per IP, at most `gap_seconds` apart."""
    attempts = materialize(
        filter_without_pushdown(
            records.filter(col("mode") == CLICK_MODE), "ip != '' AND epoch IS NOT NULL"
        )
        .groupBy("ip", "epoch", "device_id", *AD_KEYS)
        .agg(count("*").alias("attempts"), F.sum("isclick").alias("effective_clicks"))
    )
    return (
        sessionize_events(attempts, "ip", "epoch", gap_seconds)
        .groupBy("ip", timestamp_seconds("run_start").alias("burst_start"))
        .agg(
            timestamp_seconds(F.max("epoch")).alias("burst_end"),
            *sum_columns("attempts", "effective_clicks"),
            count_distinct("device_id").alias("user_count"),
            count_distinct(*AD_KEYS).alias("ad_count"),
        )
        .filter(col("attempts") >= min_attempts)
    )
