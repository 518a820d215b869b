"""Progress logging for streaming queries."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Event

from pyspark.sql import SparkSession
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
    StreamingQueryListener,
    StreamingQueryProgress,
)

logger = logging.getLogger(__name__)


class ProgressLogger(StreamingQueryListener):
    """Logs every micro-batch and warns when one takes longer than `interval` seconds."""

    def __init__(self, interval: int | None = None):
        self.interval = interval
        self.stopped = Event()

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        logger.info("stream %s has started", event.id)

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        self.note(event.progress)

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        logger.info("stream %s has stopped", event.id)
        self.stopped.set()

    def note(self, progress: StreamingQueryProgress) -> None:
        """Log the metrics of a completed micro-batch."""
        batch_id = progress.batchId
        duration_seconds = progress.batchDuration / 1000
        logger.info(
            "batch %d read %d rows in %.1f s and leaves %d rows of state",
            batch_id,
            progress.numInputRows,
            duration_seconds,
            sum(operator.numRowsTotal for operator in progress.stateOperators),
        )
        if self.interval and duration_seconds > self.interval:
            logger.warning(
                "batch %d overran the interval of %d s", batch_id, self.interval
            )


@contextmanager
def logging_progress(
    spark: SparkSession, interval: int | None = None
) -> Iterator[None]:
    """Log the progress of a streaming query that runs to termination inside the `with` block."""
    listener = ProgressLogger(interval)
    spark.streams.addListener(listener)
    try:
        yield
        # Listener events are asynchronous, so the last ones arrive shortly after the query ends.
        listener.stopped.wait(timeout=10)
    finally:
        spark.streams.removeListener(listener)
