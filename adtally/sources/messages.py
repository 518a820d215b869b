"""Streaming sources of log messages.

Every source returns the message id (`topic`, `partition_no` and `msg_offset`), the `arrived_at`
timestamp, and the message value as `line`. Message keys are not used.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, unix_seconds
from pyspark.sql.streaming import StreamingQuery

from adtally.functions.times import MINUTE, period_number
from adtally.limits import bytes_per_batch, messages_per_batch, rows_per_task
from adtally.schema import MESSAGE_ID
from adtally.sources.log_folder import NO_FILE_AGE_LIMIT_OPTIONS
from adtally.sources.tables import SCHEMAS
from adtally.stores.files import Folder, literal_path, scratch_path

KAFKA_SCHEME = "kafka://"

# Starts a streaming query that terminates once all available input is processed.
QueryStarter = Callable[[DataFrame], StreamingQuery]


def from_stored_messages(messages: DataFrame) -> DataFrame:
    """Convert stored messages to the message stream schema."""
    return messages.select(*MESSAGE_ID, "arrived_at", col("msg_value").alias("line"))


def from_kafka(df: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to the message stream schema."""
    return df.select(
        "topic",
        col("partition").cast("bigint").alias("partition_no"),
        col("offset").alias("msg_offset"),
        col("timestamp").alias("arrived_at"),
        col("value").cast("string").alias("line"),
    )


@dataclass(frozen=True)
class Subscription:
    """Source configuration for a consumer group.

    Attributes:
        source: `kafka://` followed by the bootstrap servers, or a path to stored messages. Kafka
            requires the `spark-sql-kafka-0-10` package.
        max_rows: maximum number of messages per micro-batch. The rest go to later batches.
        options: additional options for the Kafka source.
    """

    source: str
    group: str
    topics: Sequence[str]
    max_rows: int | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.max_rows is not None and self.max_rows < 1:
            raise ValueError(
                f"a batch must hold at least one message, not {self.max_rows}"
            )

    def open(self, spark: SparkSession, queue_path: str) -> DataFrame:
        """Return a stream of the topics. A stored source yields only messages already written."""
        if self.source.startswith(KAFKA_SCHEME):
            return from_kafka(
                spark.readStream.load(format="kafka", **self.kafka_options(spark))
            )
        return self._queued(spark, queue_path)

    def kafka_options(self, spark: SparkSession) -> dict[str, str]:
        """Build the Kafka source options. `minPartitions` splits skewed partitions across cores."""
        return {
            "kafka.bootstrap.servers": self.source.removeprefix(KAFKA_SCHEME),
            "kafka.group.id": self.group,
            "subscribe": ",".join(self.topics),
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": str(self.max_rows or messages_per_batch(spark)),
            "minPartitions": str(spark.sparkContext.defaultParallelism),
            **self.options,
        }

    def _queued(self, spark: SparkSession, path: str) -> DataFrame:
        """Stream messages via size-limited staging files, since file sources read whole files."""
        max_rows = self.max_rows or messages_per_batch(spark)
        num_files = math.ceil(max_rows / rows_per_task(spark))
        messages = watch_messages(spark, self.source).filter(
            col("topic").isin(list(self.topics))
        )
        messages.writeStream.trigger(availableNow=True).start(
            f"{path}/messages",
            format="parquet",
            maxRecordsPerFile=max_rows // num_files,
            checkpointLocation=f"{path}/checkpoint",
        ).awaitTermination()
        reader = spark.readStream.options(
            maxFilesPerTrigger=num_files, **NO_FILE_AGE_LIMIT_OPTIONS
        )
        return reader.schema(messages.schema).parquet(f"{path}/messages")


def watch_messages(spark: SparkSession, path: str) -> DataFrame:
    """Stream messages from a Parquet file or folder in size-limited micro-batches."""
    parent, _, name = literal_path(Folder(spark, path).path).rpartition("/")
    reader = spark.readStream.schema(SCHEMAS["ad_messages"])
    reader = reader.options(
        maxBytesPerTrigger=bytes_per_batch(spark), **NO_FILE_AGE_LIMIT_OPTIONS
    )
    # Spark streams a single file only if its path is a glob pattern, hence the braces.
    return from_stored_messages(
        reader.parquet(f"{parent}/{{{name}}}", recursiveFileLookup=True)
    )


def replay_in_order(spark: SparkSession, path: str, start_query: QueryStarter) -> None:
    """Replay stored messages through a query in arrival order, batching on minute boundaries."""
    num_batches = math.ceil(Folder(spark, path).size() / bytes_per_batch(spark))
    if num_batches <= 1:
        start_query(watch_messages(spark, path)).awaitTermination()
        return
    messages = spark.read.schema(SCHEMAS["ad_messages"]).parquet(path)
    with scratch_path(spark) as replay_path:
        MessageReplay(messages, replay_path, num_batches).play(start_query)


class MessageReplay:
    """Replays stored messages in roughly equal `slices`, range-partitioned by arrival minute.

    Each slice is moved atomically, in arrival order, into a watched folder under `path`.
    """

    def __init__(self, messages: DataFrame, path: str, slices: int):
        self.spark = messages.sparkSession
        self.folder = Folder(self.spark, path)
        self.folder.create("delivered")
        _with_slices(messages, slices).write.partitionBy("slice").parquet(
            self.folder / "waiting"
        )

    def deliver(self) -> bool:
        """Move the next slice into the watched folder. Return False if none is pending."""
        pending_slices = self.folder.names("waiting", "slice=")
        if pending_slices:
            self.folder.move(
                f"waiting/{pending_slices[0]}", f"delivered/{pending_slices[0]}"
            )
        return bool(pending_slices)

    def catch_up(self, start_query: QueryStarter) -> None:
        """Process the slices delivered since the query's last run as one micro-batch."""
        reader = self.spark.readStream.schema(SCHEMAS["ad_messages"])
        delivered_df = reader.parquet(
            self.folder / "delivered", recursiveFileLookup=True
        )
        start_query(from_stored_messages(delivered_df)).awaitTermination()

    def play(self, start_query: QueryStarter) -> None:
        """Deliver the remaining slices one by one, resuming the query after each."""
        while self.deliver():
            self.catch_up(start_query)


def _with_slices(messages: DataFrame, slices: int) -> DataFrame:
    df = messages.withColumn(
        "minute", period_number(unix_seconds("arrived_at"), MINUTE)
    )
    probabilities = [i / slices for i in range(slices)]
    quantiles = df.approxQuantile(
        "minute", probabilities, relativeError=0.1 / slices
    ) or [0]
    splits = [-math.inf, *sorted(set(quantiles)), math.inf]
    sliced_df = Bucketizer(
        splits=splits, inputCol="minute", outputCol="slice"
    ).transform(df)
    slice_id = format_string("%08d", col("slice").cast("int"))
    return sliced_df.select(*messages.columns, slice_id.alias("slice"))
