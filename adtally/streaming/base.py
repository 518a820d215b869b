"""Base classes that manage triggers, checkpoints and batch IDs for streaming jobs."""

import json
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from adtally.session import settings
from adtally.stores.batch_table import BATCHES_PER_COMPACTION, BatchTable
from adtally.stores.files import Folder
from adtally.stores.keyed_table import UpsertTable


class StreamJob(ABC):
    """Base class for a streaming query and its output tables.

    On restart, Spark replays the in-flight batch with the same batch ID. The tables commit each ID
    only once, which gives exactly-once semantics.
    """

    name = "stream"
    output_mode = "append"
    # No-data micro-batches would only close windows slightly sooner, at the cost of a full batch.
    session_settings: Mapping[str, str] = {
        "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    }

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.checkpoint = Folder(spark, f"{path}/checkpoint")

    def plan(self, source: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to `write`."""
        return source

    @abstractmethod
    def write(self, batch_id: str, batch_df: DataFrame) -> None:
        """Write one micro-batch."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's result over all input processed so far."""

    def start(self, source: DataFrame, interval: int | None = None) -> StreamingQuery:
        """Start or resume the query, triggering every `interval` seconds, or `availableNow` if unset."""
        trigger = (
            {"processingTime": f"{interval} seconds"}
            if interval
            else {"availableNow": True}
        )
        with settings(self.spark, self.session_settings):
            return (
                self.plan(source)
                .writeStream.outputMode(self.output_mode)
                .foreachBatch(
                    lambda batch_df, batch_number: self.write(
                        self._batch_id(batch_number), batch_df
                    )
                )
                .trigger(**trigger)
                .start(checkpointLocation=self.checkpoint.path)
            )

    def _output(self, table_name: str, schema: str) -> BatchTable:
        """Return an append-only output table with automatic small-file compaction."""
        return BatchTable(
            self.spark, f"{self.path}/{table_name}", schema, BATCHES_PER_COMPACTION
        )

    def _batch_id(self, batch_number: int) -> str:
        # A new checkpoint restarts at 0, so include its ID to avoid colliding with stored batches.
        checkpoint_id = json.loads(self.checkpoint.read_text("metadata"))["id"]
        return f"{self.name}-{batch_number:08d}-{checkpoint_id[:8]}"


class LiveAggregate(StreamJob):
    """A streaming aggregation whose changed rows are upserted into a table after each batch."""

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ):
        super().__init__(spark, path)
        self.totals = UpsertTable(spark, f"{path}/totals", schema, keys)

    def write(self, batch_id: str, batch_df: DataFrame) -> None:
        if not self.totals.upsert(batch_id, batch_df):
            materialize_batch(batch_df)

    def read(self) -> DataFrame:
        return self.totals.read()


def materialize_batch(batch_df: DataFrame) -> None:
    """Evaluate a replayed batch that is already written, since Spark only then commits its state."""
    batch_df.write.format("noop").mode("append").save()
