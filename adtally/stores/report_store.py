"""Report storage shared by the batch and streaming jobs."""

from pyspark.sql import SparkSession

from adtally.schema import (
    DOCUMENT_SCHEMA,
    INVALID_LINE_SCHEMA,
    MESSAGE_ID_SCHEMA,
    to_ddl,
)
from adtally.stores.batch_table import BatchTable, StagedBatchTable


class ReportStore:
    """Holds the `documents` and `quarantine` tables, one table per SQL report, and job progress.

    The `source` column identifies the file or micro-batch that a row came from.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.documents = StagedBatchTable(
            spark,
            f"{path}/documents",
            f"job string, source string, {to_ddl(DOCUMENT_SCHEMA)}",
        )
        # The message ID columns are null for lines read from files.
        self.quarantine = BatchTable(
            spark,
            f"{path}/quarantine",
            f"source string, {MESSAGE_ID_SCHEMA}, {INVALID_LINE_SCHEMA}",
        )

    def results(self, report_name: str) -> BatchTable:
        """Return the output table of an SQL report."""
        return BatchTable(self.spark, f"{self.path}/reports/{report_name}")

    def compact(self) -> None:
        """Compact small files, except in SQL report tables, which are read as plain directories."""
        self.documents.compact()
        self.quarantine.compact()

    def progress_path(self, job_name: str) -> str:
        """Return the path where a job stores the state it needs to resume."""
        return f"{self.path}/progress/{job_name}"
