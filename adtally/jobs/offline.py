"""Batch job that processes every pending log file and marks it done."""

import json
import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

from adtally.jobs.reporter import Batch, Reporter
from adtally.limits import log_bytes_per_batch
from adtally.operators.first_seen import log_order
from adtally.sources.log_folder import LogFolder, log_name
from adtally.stores.audience_state import AudienceState
from adtally.stores.files import FileEntry, Folder
from adtally.stores.report_store import ReportStore

logger = logging.getLogger(__name__)

FILES_PER_BATCH = 5000


@dataclass(frozen=True)
class FileBatch:
    """Log files that are read in one scan and stored under one batch id."""

    id: str
    logs: list[FileEntry]


class OfflineReportJob:
    """Processes pending log files in batches, in name order, producing documents per file.

    A manifest is written to the report store before each batch starts. After a crash, the next run
    resumes that batch under the same id, even if new files have arrived. Files that were removed or
    replaced in the meantime, such as a corrupt archive, are excluded from the resumed batch.
    """

    def __init__(
        self,
        logs: LogFolder,
        reporter: Reporter,
        name: str = "batch",
        files_per_batch: int = FILES_PER_BATCH,
    ):
        if files_per_batch < 1:
            raise ValueError(
                f"a batch must hold at least one file, not {files_per_batch}"
            )
        self.logs = logs
        self.reporter = reporter
        self.name = name
        self.files_per_batch = files_per_batch
        self._journal = Folder(logs.spark, reporter.store.progress_path(name))

    def run(self) -> int:
        """Process all currently pending logs and return the number marked done."""
        pending = self.logs.pending()
        total = len(pending)
        while pending:
            batch = self.next_batch(pending)
            self.store(batch)
            processed = set(batch.logs)
            self.logs.mark_done(*sorted(processed.intersection(pending)))
            pending = [log for log in pending if log not in processed]
        return total

    def next_batch(self, pending: list[FileEntry]) -> FileBatch:
        """Return the unfinished batch, if any, or create one from the first `pending` logs."""
        manifest_names = self._journal.names(prefix="batch-")
        if manifest_names:
            manifest = json.loads(self._journal.read_text(manifest_names[-1]))
            planned = {FileEntry(*log) for log in manifest["logs"]}
            if unfinished := [log for log in pending if log in planned]:
                return FileBatch(manifest["id"], unfinished)
        batch_number = (
            int(manifest_names[-1].removeprefix("batch-")) + 1 if manifest_names else 0
        )
        # The random suffix prevents id collisions when several stores share one audience state.
        batch_id = f"{self.name}-{batch_number:08d}-{uuid.uuid4().hex[:8]}"
        batch = FileBatch(batch_id, self._batchful(pending))
        with self._journal.staged(f"batch-{batch_number:08d}") as staged_name:
            self._journal.write_text(
                staged_name, json.dumps({"id": batch.id, "logs": batch.logs})
            )
        return batch

    def store(self, batch: FileBatch) -> None:
        """Write all outputs of a batch. The caller marks its logs done afterwards."""
        if self.reporter.has_reported(batch.id):
            return
        logger.info("reporting %d files as %s", len(batch.logs), batch.id)
        lines = self.logs.read(batch.logs).withColumnRenamed("file_name", "source")
        sources = [log_name(log) for log in batch.logs]
        order = ["source", *log_order("logged_ids")]
        self.reporter.report(Batch(self.name, batch.id, lines, sources, order))

    def _batchful(self, pending: list[FileEntry]) -> list[FileEntry]:
        """Select logs in order until the file count or byte limit is reached."""
        selected = []
        remaining_bytes = log_bytes_per_batch(self.logs.spark)
        candidates = pending[: self.files_per_batch]
        for log, size in zip(candidates, self.logs.sizes(candidates)):
            selected.append(log)
            remaining_bytes -= size
            if remaining_bytes <= 0:
                break
        return selected


def run_offline_report(
    spark: SparkSession,
    input_folder: str,
    report_store_path: str,
    audience_state_path: str,
    line_separator: str | None = None,
) -> int:
    """Run the batch job with default settings and return the number of log files processed."""
    reporter = Reporter(
        ReportStore(spark, report_store_path), AudienceState(spark, audience_state_path)
    )
    return OfflineReportJob(
        LogFolder(spark, input_folder, line_separator), reporter
    ).run()
