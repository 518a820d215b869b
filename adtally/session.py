"""Spark session setup and helpers for caching and checkpointing intermediate results."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"

# Static settings that cannot be changed after the session starts.
_STARTUP_CONFIG = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    # Fair scheduling lets background compaction share executors with the batches.
    "spark.scheduler.mode": "FAIR",
    # Capturing a column's Python call site takes more JVM calls than building the column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Defaults that spark-submit can override.
_DEFAULT_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    # Streaming queries run in cloned sessions. Disabling isolation lets them share compiled code.
    "spark.sql.artifact.isolation.enabled": "false",
    # Keep streaming state off-heap and checkpoint only its changelog.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str, log_level: str = "WARN", options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured Spark session for a job.

    Master, resources and the checkpoint folder come from spark-submit, or else from `options`.
    """
    startup_config = {**_STARTUP_CONFIG, **(options or {})}
    spark = (
        SparkSession.builder.appName(app_name).config(map=startup_config).getOrCreate()
    )
    submitted_config = spark.sparkContext.getConf()
    for key, value in _DEFAULT_CONFIG.items():
        if not submitted_config.contains(key):
            spark.conf.set(key, value)
    spark.sparkContext.setLogLevel(log_level)
    # Fail fast if the cluster has no shared folder, rather than when a batch first needs it.
    shared_folder(spark)
    return spark


def shared_folder(spark: SparkSession) -> str:
    """Return the `spark.checkpoint.dir` folder, which must be accessible to all executors.

    The setting is optional only in local mode, which falls back to a temporary folder.
    """
    context = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR, None)
    if context.getCheckpointDir() is None:
        if not configured_dir and not context.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR} to a folder that all executors share"
            )
        context.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="adtally-"))
    return configured_dir or context.getCheckpointDir()


def make_work_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to truncate lineage. The result survives executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for reuse across actions in a `with` block. Lost partitions are recomputed."""
    # Columnar compression costs more than it saves on a cache that is read only a few times.
    with settings(
        rows.sparkSession, {"spark.sql.inMemoryColumnarStorage.compressed": "false"}
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
