"""Helpers that create fresh stores for a plan and populate them from the platform's tables."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from adtally.session import make_work_path
from adtally.sources.log_folder import LogFolder, restore_logs
from adtally.sources.messages import replay_in_order, watch_messages
from adtally.sources.tables import read_table, get_table_path
from adtally.stores.audience_state import AudienceState
from adtally.stores.files import scratch_path
from adtally.stores.report_store import ReportStore
from adtally.streaming.base import StreamJob


def create_empty_store(spark: SparkSession) -> ReportStore:
    """Create an empty report store."""
    return ReportStore(spark, make_work_path(spark, "reports"))


def create_empty_state(spark: SparkSession) -> AudienceState:
    """Create an empty audience state."""
    return AudienceState(spark, make_work_path(spark, "audience"))


def create_seeded_state(spark: SparkSession, data_dir: str) -> AudienceState:
    """Create an audience state seeded with the stored audience keys."""
    state = create_empty_state(spark)
    state.take_over(read_table(spark, data_dir, "audience_keys"))
    return state


@contextmanager
def restored_logs(spark: SparkSession, data_dir: str) -> Iterator[LogFolder]:
    """Yield a temporary folder of pending and processed logs restored from the stored lines."""
    with scratch_path(spark) as path:
        yield restore_logs(read_table(spark, data_dir, "log_lines"), path)


def read_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored messages directly from their table path."""
    return watch_messages(spark, get_table_path(data_dir, "ad_messages"))


def run_over_messages(job: StreamJob, data_dir: str) -> DataFrame:
    """Run an order-independent streaming job over all stored messages and return its result."""
    job.start(read_message_stream(job.spark, data_dir)).awaitTermination()
    return job.read()


def run_in_arrival_order(job: StreamJob, data_dir: str) -> DataFrame:
    """Replay all stored messages through a job in broker arrival order and return its result."""
    replay_in_order(job.spark, get_table_path(data_dir, "ad_messages"), job.start)
    return job.read()
