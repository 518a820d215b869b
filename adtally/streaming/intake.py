"""Data quality jobs for the message stream: invalid, duplicate and late records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, unix_seconds, when, zeroifnull

from adtally.functions.keys import record_digest
from adtally.functions.times import HOUR, MINUTE, period_number, period_start
from adtally.operators.lines import filter_valid_lines, validate_lines
from adtally.operators.records import with_derived_columns, filter_without_pushdown
from adtally.operators.totals import build_metric_aggregates, sum_columns
from adtally.schema import (
    AD_KEYS,
    LOG_FIELDS,
    MESSAGE_ID,
    MESSAGE_ID_SCHEMA,
    build_string_ddl,
)
from adtally.session import cached
from adtally.stores.distinct_table import DeduplicatedTable
from adtally.stores.keyed_table import UpsertTable
from adtally.streaming.base import StreamJob
from adtally.streaming.reports import MIN_FIELDS


class MessageTriage(StreamJob):
    """Counts deliveries per partition and outcome: dropped, accepted, or the quarantine reason."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.quarantine = self._output(
            "quarantine", f"{MESSAGE_ID_SCHEMA}, line string, reason string"
        )
        self.totals = UpsertTable(
            spark,
            f"{path}/totals",
            "topic string, partition_no bigint, outcome string, deliveries bigint, "
            "first_offset bigint, last_offset bigint, last_arrived_at timestamp",
            ["topic", "partition_no", "outcome"],
        )

    def plan(self, source: DataFrame) -> DataFrame:
        is_dropped = col("field_count") < MIN_FIELDS
        outcome = when(is_dropped, "dropped").otherwise(
            coalesce("reason", lit("accepted"))
        )
        rejected_line = when(~is_dropped & col("reason").isNotNull(), col("line"))
        return validate_lines(source).select(
            *MESSAGE_ID,
            "arrived_at",
            rejected_line.alias("line"),
            outcome.alias("outcome"),
        )

    def write(self, batch_id: str, batch_df: DataFrame) -> None:
        with cached(batch_df):
            rejected_df = batch_df.filter("line IS NOT NULL").withColumnRenamed(
                "outcome", "reason"
            )
            self.quarantine.append(batch_id, rejected_df.drop("arrived_at"))
            deliveries_df = batch_df.select(
                *self.totals.keys,
                lit(1).alias("deliveries"),
                col("msg_offset").alias("first_offset"),
                col("msg_offset").alias("last_offset"),
                col("arrived_at").alias("last_arrived_at"),
            )
            self.totals.accumulate(
                batch_id,
                deliveries_df,
                *sum_columns("deliveries"),
                F.min("first_offset").alias("first_offset"),
                F.max("last_offset").alias("last_offset"),
                F.max("last_arrived_at").alias("last_arrived_at"),
            )

    def read(self) -> DataFrame:
        return self.totals.read()


class RecordDeduplication(StreamJob):
    """Deduplicates records into the `clean` table, however far apart the duplicates arrive.

    The table itself is the deduplication state, so duplicates are detected across checkpoints.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        schema = f"digest binary, {build_string_ddl(LOG_FIELDS)}"
        self.clean = DeduplicatedTable(spark, f"{path}/clean", schema, ["digest"])

    def plan(self, source: DataFrame) -> DataFrame:
        period = zeroifnull(period_number(col("epoch"), HOUR)).alias("period")
        digest = record_digest().alias("digest")
        return filter_valid_lines(validate_lines(source)).select(
            digest, *LOG_FIELDS, period
        )

    def write(self, batch_id: str, batch_df: DataFrame) -> None:
        self.clean.add(batch_id, batch_df)

    def read(self) -> DataFrame:
        """Aggregate the deduplicated records per ad."""
        records_df = with_derived_columns(self.clean.read())
        return records_df.groupBy(*AD_KEYS).agg(
            *build_metric_aggregates("records", "shows", "clicks", "cost")
        )


class LateCorrections(StreamJob):
    """Tracks on-time and late totals per advertiser and hour, allowing `grace` seconds of lateness.

    Records past the hour's end plus `grace` are also written to `corrections` and never dropped.
    """

    def __init__(self, spark: SparkSession, path: str, grace: int = 10 * MINUTE):
        super().__init__(spark, path)
        self.grace = grace
        key_schema = "advertisersid string, hour_start timestamp"
        self.corrections = self._output(
            "corrections",
            f"{MESSAGE_ID_SCHEMA}, arrived_at timestamp, {key_schema}, isshow int, cost double, "
            "line string",
        )
        self.totals = UpsertTable(
            spark,
            f"{path}/totals",
            f"{key_schema}, on_time_records bigint, late_records bigint, late_shows bigint, "
            "on_time_cost double, late_cost double, settled_at timestamp",
            ["advertisersid", "hour_start"],
        )

    def plan(self, source: DataFrame) -> DataFrame:
        hour_start = period_start(col("epoch"), HOUR)
        is_late = (
            unix_seconds("arrived_at") >= unix_seconds(hour_start) + HOUR + self.grace
        )
        return filter_without_pushdown(
            validate_lines(source), "reason IS NULL AND epoch IS NOT NULL"
        ).select(
            *MESSAGE_ID,
            "arrived_at",
            "advertisersid",
            hour_start.alias("hour_start"),
            "isshow",
            "cost",
            when(is_late, col("line")).alias("line"),
            is_late.alias("late"),
        )

    def write(self, batch_id: str, batch_df: DataFrame) -> None:
        is_late = col("late")
        metrics = {
            "on_time_records": when(is_late, 0).otherwise(1),
            "late_records": when(is_late, 1).otherwise(0),
            "late_shows": when(is_late, col("isshow")).otherwise(0),
            "on_time_cost": when(is_late, 0).otherwise(col("cost")),
            "late_cost": when(is_late, col("cost")).otherwise(0),
        }
        with cached(batch_df):
            self.corrections.append(batch_id, batch_df.filter(is_late).drop("late"))
            increment_df = batch_df.withColumns(metrics).select(
                *self.totals.keys, *metrics, col("arrived_at").alias("settled_at")
            )
            last_arrival = F.max("settled_at").alias("settled_at")
            self.totals.accumulate(
                batch_id, increment_df, *sum_columns(*metrics), last_arrival
            )

    def read(self) -> DataFrame:
        return self.totals.read()
