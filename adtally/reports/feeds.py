"""Operational health metrics for the two feeds and the audience state."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    lag,
    length,
    lit,
    map_from_entries,
    sequence,
    sqrt,
    struct,
    substr,
    timestamp_seconds,
    try_divide,
    try_element_at,
    unix_seconds,
    when,
    zeroifnull,
)

from adtally.functions.keys import KEY_PREFIXES, record_digest
from adtally.functions.times import (
    DAY,
    HOUR,
    HOURS_PER_DAY,
    MINUTE,
    day_of,
    hour_of_day,
)
from adtally.operators.lines import REJECT_REASONS
from adtally.operators.records import filter_without_pushdown
from adtally.operators.runs import sessionize_events
from adtally.operators.totals import build_metric_aggregates, sum_if
from adtally.session import materialize

# Lower bounds of the arrival delay buckets, in seconds.
DELAY_BANDS = (0, 10, MINUTE, 10 * MINUTE, HOUR, 2 * HOUR, DAY)


def compute_file_health(validated_df: DataFrame) -> DataFrame:
    """Return each file's reject counts by reason, duplicate count and event time range."""
    reason = col("reason")
    line_count = col("count")
    event_time = when(reason.isNull(), timestamp_seconds("epoch")).alias("time")
    return (
        validated_df.groupBy("file_name", "reason", record_digest(), event_time)
        .count()
        .groupBy("file_name")
        .agg(
            F.sum(line_count).alias("lines"),
            sum_if(reason.isNull(), line_count).alias("accepted"),
            *(
                sum_if(reason == code, line_count).alias(code)
                for code in REJECT_REASONS
            ),
            sum_if(reason.isNull(), line_count - 1).alias("repeats"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
        )
    )


def find_offset_ranges(messages_df: DataFrame) -> DataFrame:
    """Return the contiguous offset ranges per partition. Multiple ranges indicate message loss."""
    partition = struct("topic", "partition_no").alias("partition")
    offsets_df = materialize(messages_df.groupBy(partition, "msg_offset").count())
    previous_end = lag("last_offset").over(
        Window.partitionBy("partition").orderBy("run_start")
    )
    return (
        sessionize_events(offsets_df, "partition", "msg_offset", gap=1)
        .groupBy("partition", "run_start")
        .agg(
            F.max("msg_offset").alias("last_offset"),
            F.sum(col("count") - 1).alias("redeliveries"),
        )
        .select(
            "partition.*",
            col("run_start").alias("first_offset"),
            "last_offset",
            "redeliveries",
            zeroifnull(col("run_start") - previous_end - 1).alias("missing_before"),
        )
    )


def compute_arrival_delays(validated_df: DataFrame) -> DataFrame:
    """Bucket each collector's timestamped records into `DELAY_BANDS` by broker arrival delay.

    `delay_from` is null when the event time is later than the arrival time. `share_so_far` is the
    cumulative share of records, i.e. a metric's completeness at the bucket's upper bound.
    """
    delay = unix_seconds("arrived_at") - col("epoch")
    bucket = greatest(
        *(when(delay >= lower_bound, lower_bound) for lower_bound in DELAY_BANDS)
    )
    window = Window.partitionBy("processnode")
    record_count = F.sum("records")
    cumulative_share = record_count.over(
        window.orderBy("delay_from")
    ) / record_count.over(window)
    return (
        filter_without_pushdown(validated_df, "reason IS NULL AND epoch IS NOT NULL")
        .groupBy("processnode", bucket.alias("delay_from"))
        .agg(*build_metric_aggregates("records", "shows", "cost"))
        .withColumn("share_so_far", cumulative_share)
    )


def compute_collector_shortfalls(records_df: DataFrame) -> DataFrame:
    """Compare actual and expected record counts for all 24 hours of each collector's active days.

    The expected count assumes a collector has the same share of traffic in every hour of the day.
    Low overall traffic therefore does not look like an outage, but logging nothing while other
    collectors are active does. `zscore` is the difference in Poisson standard deviations.
    """
    hourly_df = (
        filter_without_pushdown(records_df, "epoch IS NOT NULL")
        .groupBy("processnode", "day", hour_of_day(col("epoch")).alias("hour"))
        .agg(*build_metric_aggregates("records"))
        .groupBy("processnode", "day")
        .agg(
            map_from_entries(collect_list(struct("hour", "records"))).alias("by_hour"),
            F.sum("records").alias("day_records"),
        )
        .withColumn("hour", explode(sequence(lit(0), lit(HOURS_PER_DAY - 1))))
        .withColumn("records", zeroifnull(try_element_at("by_hour", "hour")))
    )
    hourly_df = materialize(hourly_df.drop("by_hour"))
    share = F.sum("records") / F.sum("day_records")
    hourly_share_df = hourly_df.groupBy("day", "hour").agg(share.alias("hour_share"))
    expected = col("day_records") * col("hour_share")
    return hourly_df.join(hourly_share_df, ["day", "hour"]).select(
        "processnode",
        "day",
        "hour",
        "records",
        expected.alias("expected"),
        try_divide(col("records") - expected, sqrt(expected)).alias("zscore"),
    )


def count_unpaired_keys(keys_df: DataFrame) -> DataFrame:
    """Count audience state keys without a matching show or click key, by write date and kind.

    Every record produces both keys, so an unpaired key indicates a lost write on that day.
    """
    is_click = col("row_key").startswith(KEY_PREFIXES["click"])
    prefix = when(is_click, KEY_PREFIXES["click"]).otherwise(KEY_PREFIXES["show"])
    audience_window = Window.partitionBy(substr("row_key", length(prefix) + 1))
    is_unpaired = F.min(is_click).over(audience_window) == F.max(is_click).over(
        audience_window
    )
    return (
        keys_df.select(
            day_of(unix_seconds("written_at")).alias("day"),
            when(is_click, "click").otherwise("show").alias("kind"),
            is_unpaired.alias("alone"),
        )
        .groupBy("day", "kind")
        .agg(count("*").alias("key_count"), count_if("alone").alias("unpaired"))
    )
