"""Size thresholds that control operator plan selection and input batching.

They affect how a job runs and how its stored output is split, but not the overall result.
"""

from pyspark.sql import SparkSession

BROADCAST_BYTES = "spark.adtally.broadcastBytes"
ROWS_PER_TASK = "spark.adtally.rowsPerTask"
BYTES_PER_BATCH = "spark.adtally.bytesPerBatch"
MESSAGES_PER_BATCH = "spark.adtally.messagesPerBatch"
LOG_BYTES_PER_BATCH = "spark.adtally.logBytesPerBatch"


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, of a table that can be broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES, str(64 << 20)))


def rows_per_task(spark: SparkSession) -> int:
    """Return the row count above which a key is treated as skewed and split across tasks."""
    return int(spark.conf.get(ROWS_PER_TASK, "100000"))


def bytes_per_batch(spark: SparkSession) -> int:
    """Return the micro-batch size in bytes for file streams (default: 128 MB per core)."""
    default = spark.sparkContext.defaultParallelism * (128 << 20)
    return int(spark.conf.get(BYTES_PER_BATCH, str(default)))


def messages_per_batch(spark: SparkSession) -> int:
    """Return the micro-batch size in messages for subscriptions (default: 500,000 per core)."""
    default = spark.sparkContext.defaultParallelism * 500_000
    return int(spark.conf.get(MESSAGES_PER_BATCH, str(default)))


def log_bytes_per_batch(spark: SparkSession) -> int:
    """Return how many log bytes the batch job parses and caches at once (default: 4 GB per core)."""
    default = spark.sparkContext.defaultParallelism * (4 << 30)
    return int(spark.conf.get(LOG_BYTES_PER_BATCH, str(default)))
