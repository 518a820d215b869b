"""Event-time jobs: sliding windows, sessionization, and joining clicks to shows (impressions).

These jobs process records whose event time is within two hours of their arrival time. They store
state in tables and use no watermark, so no records are dropped however far a partition lags.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    expr,
    lag,
    lit,
    sequence,
    timestamp_seconds,
    try_divide,
    when,
)

from adtally.functions.times import HOUR, MINUTE, period_number
from adtally.operators.joins import lookup_join, prefilter_by_keys
from adtally.operators.lines import validate_lines
from adtally.operators.records import filter_without_pushdown
from adtally.operators.totals import sum_columns
from adtally.schema import MESSAGE_ID, MESSAGE_ID_SCHEMA
from adtally.session import cached
from adtally.stores.distinct_table import DeduplicatedTable
from adtally.stores.keyed_table import UpsertTable
from adtally.streaming.base import StreamJob

CLOCK_SKEW_TOLERANCE = 2 * HOUR

_ACTIVITY_METRICS = ("records", "shows", "clicks", "cost")
_ACTIVITY_SCHEMA = "records bigint, shows bigint, clicks bigint, cost double"


def parse_on_time_records(messages_df: DataFrame, condition: str = "true") -> DataFrame:
    """Return the valid, on-time records matching `condition`, with activity metric columns."""
    epoch = col("epoch")
    is_on_time = col("arrived_at").between(
        timestamp_seconds(epoch - CLOCK_SKEW_TOLERANCE),
        timestamp_seconds(epoch + CLOCK_SKEW_TOLERANCE),
    )
    records_df = filter_without_pushdown(
        validate_lines(messages_df),
        col("reason").isNull() & is_on_time & expr(condition),
    )
    return records_df.selectExpr(
        "*", "1 AS records", "isshow AS shows", "isclick AS clicks"
    )


class SlidingClickRate(StreamJob):
    """Computes click rate and cost per advertiser in `length`-second windows, one every `slide`."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        length: int = 15 * MINUTE,
        slide: int = 5 * MINUTE,
    ):
        super().__init__(spark, path)
        self.length = length
        self.slide = slide
        schema = f"advertisersid string, window_start timestamp, {_ACTIVITY_SCHEMA}"
        self.totals = UpsertTable(
            spark, f"{path}/totals", schema, ["advertisersid", "window_start"]
        )

    def plan(self, source: DataFrame) -> DataFrame:
        first_window = period_number(col("epoch") - self.length, self.slide) + 1
        last_window = period_number(col("epoch"), self.slide)
        return (
            parse_on_time_records(source)
            .withColumn(
                "window",
                explode(
                    when(
                        first_window <= last_window, sequence(first_window, last_window)
                    )
                ),
            )
            .withColumn("window_start", timestamp_seconds(col("window") * self.slide))
            .select(*self.totals.keys, *_ACTIVITY_METRICS)
        )

    def write(self, batch_id: str, batch_df: DataFrame) -> None:
        self.totals.accumulate(batch_id, batch_df, *sum_columns(*_ACTIVITY_METRICS))

    def read(self) -> DataFrame:
        return self.totals.read().withColumn(
            "click_rate", try_divide("clicks", "shows")
        )


class UserVisits(StreamJob):
    """Sessionizes each device's activity into visits, split at gaps of more than `idle` seconds.

    A device's records within one `idle`-second time slot always belong to the same visit, so a
    batch updates only the affected slots. Slots within the gap threshold are merged on read.
    """

    def __init__(self, spark: SparkSession, path: str, idle: int = 30 * MINUTE):
        super().__init__(spark, path)
        self.idle = idle
        schema = (
            f"uuid string, slot bigint, opens bigint, closes bigint, {_ACTIVITY_SCHEMA}"
        )
        self.slots = UpsertTable(spark, f"{path}/slots", schema, ["uuid", "slot"])

    def plan(self, source: DataFrame) -> DataFrame:
        epoch = col("epoch")
        slot_columns = {
            "slot": period_number(epoch, self.idle),
            "opens": epoch,
            "closes": epoch,
        }
        records_df = parse_on_time_records(source, "uuid != ''").withColumns(
            slot_columns
        )
        return records_df.select("uuid", *slot_columns, *_ACTIVITY_METRICS)

    def write(self, batch_id: str, batch_df: DataFrame) -> None:
        time_bounds = F.min("opens").alias("opens"), F.max("closes").alias("closes")
        self.slots.accumulate(
            batch_id, batch_df, *time_bounds, *sum_columns(*_ACTIVITY_METRICS)
        )

    def read(self) -> DataFrame:
        # Even a high-volume device has only one row per slot, which limits skew.
        device_window = Window.partitionBy("uuid").orderBy("slot")
        gap_seconds = col("opens") - lag("closes").over(device_window)
        return (
            self.slots.read()
            .withColumn(
                "starts", when(gap_seconds <= self.idle, None).otherwise(col("opens"))
            )
            .withColumn(
                "visit_start", timestamp_seconds(F.max("starts").over(device_window))
            )
            .groupBy("uuid", "visit_start")
            .agg(
                timestamp_seconds(F.max("closes")).alias("visit_end"),
                *sum_columns(*_ACTIVITY_METRICS),
            )
        )


class ClickShowJoin(StreamJob):
    """Joins each click to shows from the same auction in the preceding `lookback` seconds.

    Shows and clicks are stored in `events`, which deduplicates redeliveries. A match is appended to
    `pairs` by the batch in which its second event arrives. Each batch reads only the events for its
    own auctions in the same and adjacent periods, and salts only the hot auction keys.
    """

    _CLICK = ["click_topic", "click_partition", "click_offset"]
    _SHOW = ["show_topic", "show_partition", "show_offset"]

    def __init__(self, spark: SparkSession, path: str, lookback: int = 30 * MINUTE):
        super().__init__(spark, path)
        self.lookback = lookback
        event_schema = f"{MESSAGE_ID_SCHEMA}, sessionid string, epoch bigint, isclick int, batch string"
        self.events = DeduplicatedTable(
            spark, f"{path}/events", event_schema, MESSAGE_ID
        )
        self.pairs = self._output(
            "pairs",
            "click_topic string, click_partition bigint, click_offset bigint, "
            "show_topic string, show_partition bigint, show_offset bigint, "
            "sessionid string, delay_seconds bigint",
        )

    def plan(self, source: DataFrame) -> DataFrame:
        period = period_number(col("epoch"), self.lookback).alias("period")
        events_df = parse_on_time_records(
            source, "isshow + isclick > 0 AND sessionid != ''"
        )
        return events_df.select(*MESSAGE_ID, "sessionid", "epoch", "isclick", period)

    def write(self, batch_id: str, batch_df: DataFrame) -> None:
        new_events_df = self.events.add(
            batch_id, batch_df.withColumn("batch", lit(batch_id))
        )
        candidate_periods = explode(
            sequence(col("period") - 1, col("period") + 1)
        ).alias("period")
        candidates_df = prefilter_by_keys(
            self.events.read_periods(new_events_df.select(candidate_periods)),
            new_events_df,
            ["sessionid"],
        )
        with cached(
            candidates_df.withColumn("is_new", col("batch") == batch_id)
        ) as events_df:
            self.pairs.append(batch_id, self._new_pairs(events_df))

    def read(self) -> DataFrame:
        """Return the matched pairs and the clicks that have no matching show yet."""
        pairs_df = self.pairs.read()
        clicks_df = (
            self.events.read().filter("isclick = 1").select(*MESSAGE_ID, "sessionid")
        )
        matched_df = pairs_df.select(self._CLICK).distinct()
        unmatched_df = clicks_df.toDF(*self._CLICK, "sessionid").join(
            matched_df, self._CLICK, "anti"
        )
        return pairs_df.unionByName(unmatched_df, allowMissingColumns=True)

    def _new_pairs(self, events_df: DataFrame) -> DataFrame:
        """Join clicks to shows in the same or previous period, where at least one side is new."""
        join_keys = ["sessionid", "period", "is_new"]
        shows_df = events_df.filter("isclick = 0").select(
            *join_keys, *MESSAGE_ID, "epoch"
        )
        show_is_new_values = array_distinct(array(lit(True), ~col("is_new")))
        clicks_df = (
            events_df.filter("isclick = 1")
            .withColumn("period", explode(array(col("period") - 1, "period")))
            .withColumn("is_new", explode(show_is_new_values))
            .select(shows_df.columns)
            .toDF(*join_keys, *self._CLICK, "clicked")
        )
        delay = col("clicked") - col("shown")
        within_lookback = delay.between(0, self.lookback)
        return (
            lookup_join(
                shows_df.toDF(*join_keys, *self._SHOW, "shown"),
                clicks_df,
                join_keys,
                within_lookback,
            )
            .filter("clicked IS NOT NULL")
            .select(
                *self._CLICK, *self._SHOW, "sessionid", delay.alias("delay_seconds")
            )
        )
