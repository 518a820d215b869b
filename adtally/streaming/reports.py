"""Streaming jobs for the hourly ad report."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_if,
    lit,
    to_json,
    unix_seconds,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from adtally.functions.times import MINUTE, format_minute, period_start
from adtally.jobs.reporter import Batch, Reporter
from adtally.operators.lines import (
    FIELD_COUNT,
    filter_valid_lines,
    validate_lines,
    checked_once,
    filter_invalid_lines,
)
from adtally.operators.totals import sum_if, sum_columns
from adtally.reports.hourly import aggregate_hourly, merge_partials
from adtally.schema import (
    DOCUMENT_SCHEMA,
    INVALID_LINE_SCHEMA,
    GROUP_KEYS,
    MESSAGE_ID,
    SUM_COLUMNS,
    to_ddl,
    build_string_ddl,
)
from adtally.sources.messages import Subscription
from adtally.stores.audience_state import AudienceState
from adtally.stores.distinct_table import DeduplicatedTable
from adtally.stores.keyed_table import UpsertTable
from adtally.stores.report_store import ReportStore
from adtally.streaming.base import StreamJob

BATCH_INTERVAL = MINUTE
# Messages with fewer fields are treated as noise on the topic rather than as malformed records.
MIN_FIELDS = FIELD_COUNT - 1


class ReportStream(StreamJob):
    """Reports each minute of arrivals the same way the batch job reports an input file.

    The source is named `NAME-yyyyMMddHHmm`. A minute that spans two micro-batches produces two
    partial reports under that name.

    Late records are never dropped. Each counts toward its own event date and hour, so a group can
    appear in many batches and readers must sum its documents.
    """

    def __init__(self, reporter: Reporter, name: str = "stream"):
        super().__init__(reporter.store.spark, reporter.store.progress_path(name))
        self.reporter = reporter
        self.name = name

    def write(self, batch_id: str, batch_df: DataFrame) -> None:
        self.reporter.report(self._batch(batch_id, batch_df))

    def read(self) -> DataFrame:
        return merge_partials(
            self.reporter.store.documents.read().filter(col("job") == self.name)
        )

    def _batch(self, batch_id: str, batch_df: DataFrame) -> Batch:
        source_name = concat(lit(f"{self.name}-"), format_minute(col("arrived_at")))
        lines_df = batch_df.withColumn("source", source_name)
        return Batch(
            self.name, batch_id, lines_df, None, ["arrived_at", *MESSAGE_ID], MIN_FIELDS
        )


class TopicConsumer(ReportStream):
    """A report stream for a consumer group that records consumption per batch and partition.

    Progress is saved in the report store under the group name, so later runs resume from it.
    """

    _PARTITION = ("topic", "partition_no")

    def __init__(self, reporter: Reporter, subscription: Subscription):
        super().__init__(reporter, subscription.group)
        self.subscription = subscription
        self.consumed = self._output(
            "consumed",
            "batch string, topic string, partition_no bigint, deliveries bigint, reported bigint, "
            "cost double, last_offset bigint",
        )

    def messages(self) -> DataFrame:
        """Open the source stream to pass to `start`."""
        return self.subscription.open(self.spark, f"{self.path}/queue")

    def write(self, batch_id: str, batch_df: DataFrame) -> None:
        def write_partition_stats(validated_df: DataFrame) -> None:
            is_accepted = col("reason").isNull()
            stats_df = validated_df.groupBy(
                lit(batch_id).alias("batch"), *self._PARTITION
            ).agg(
                count("*").alias("deliveries"),
                count_if(is_accepted).alias("reported"),
                sum_if(is_accepted, "cost").alias("cost"),
                F.max("msg_offset").alias("last_offset"),
            )
            self.consumed.append(batch_id, stats_df)

        self.reporter.report(
            self._batch(batch_id, batch_df), then=write_partition_stats
        )

    def progress(self) -> DataFrame:
        """Return the totals, last offset, batch count and largest batch for each partition."""
        batch_row_count = F.sum("deliveries").over(Window.partitionBy("batch"))
        return (
            self.consumed.read()
            .withColumn("batch_rows", batch_row_count)
            .groupBy(*self._PARTITION)
            .agg(
                *sum_columns("deliveries", "reported", "cost"),
                F.max("last_offset").alias("last_offset"),
                count("*").alias("batches"),
                F.max("batch_rows").alias("largest_batch"),
            )
        )


def start_streaming_report(
    messages_df: DataFrame,
    report_store_path: str,
    audience_state_path: str,
    interval: int | None = BATCH_INTERVAL,
) -> StreamingQuery:
    """Start the streaming report with default settings, checkpointing to the report store."""
    spark = messages_df.sparkSession
    reporter = Reporter(
        ReportStore(spark, report_store_path), AudienceState(spark, audience_state_path)
    )
    return ReportStream(reporter).start(messages_df, interval)


class MinutePartials(StreamJob):
    """Produces one partial report per arrival minute, regardless of micro-batch boundaries."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.documents = self._output(
            "documents", f"batch_start timestamp, {to_ddl(DOCUMENT_SCHEMA)}"
        )

    def write(self, batch_id: str, batch_df: DataFrame) -> None:
        arrival_minute = period_start(unix_seconds("arrived_at"), BATCH_INTERVAL).alias(
            "batch_start"
        )
        self.documents.append(
            batch_id,
            aggregate_hourly(
                filter_valid_lines(validate_lines(batch_df)), arrival_minute
            ),
        )

    def read(self) -> DataFrame:
        return merge_partials(self.documents.read(), ["batch_start", *GROUP_KEYS])


class LogFolderTotals(StreamJob):
    """Computes hourly totals over a watched log directory. The checkpoint tracks processed files.

    The `counted` table has one entry per log file and group, so a log that spans several batches
    increments a group's `file_count` only once.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.totals = UpsertTable(
            spark,
            f"{path}/totals",
            f"{to_ddl(DOCUMENT_SCHEMA)}, file_count bigint",
            GROUP_KEYS,
        )
        self.quarantine = self._output(
            "quarantine", f"file_name string, {INVALID_LINE_SCHEMA}"
        )
        entry_schema = f"entry string, {build_string_ddl(GROUP_KEYS)}"
        self.counted = DeduplicatedTable(
            spark, f"{path}/counted", entry_schema, ["entry"]
        )

    def write(self, batch_id: str, batch_df: DataFrame) -> None:
        with checked_once(batch_df) as validated_df:
            self.quarantine.append(
                batch_id, filter_invalid_lines(validated_df, "file_name")
            )
            documents_df = aggregate_hourly(
                filter_valid_lines(validated_df), "file_name"
            )
            entry_key = to_json(array("file_name", *GROUP_KEYS)).alias("entry")
            entries_df = documents_df.select(
                entry_key, *GROUP_KEYS, xxhash64("file_name").alias("period")
            )
            file_counts_df = self.counted.add(batch_id, entries_df).select(
                *GROUP_KEYS, lit(1).alias("file_count")
            )
            increment_df = documents_df.drop("file_name").unionByName(
                file_counts_df, allowMissingColumns=True
            )
            self.totals.accumulate(
                batch_id, increment_df, *sum_columns(*SUM_COLUMNS, "file_count")
            )

    def read(self) -> DataFrame:
        return self.totals.read()
