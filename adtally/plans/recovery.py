"""Recovery drills: crash each job at its worst-case point and restart from persisted state only."""

from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from adtally.jobs.margins import MarginHistory
from adtally.jobs.offline import OfflineReportJob
from adtally.jobs.reporter import Reporter
from adtally.plans.workspace import (
    create_empty_state,
    create_empty_store,
    restored_logs,
    run_over_messages,
    create_seeded_state,
)
from adtally.reports.hourly import merge_partials
from adtally.schema import GROUP_KEYS, SUM_COLUMNS
from adtally.session import make_work_path
from adtally.sources.log_folder import LogFolder
from adtally.sources.messages import MessageReplay
from adtally.sources.tables import read_pending_lines, read_table
from adtally.stores.audience_state import AudienceState
from adtally.stores.documents import DocumentSink
from adtally.stores.files import Folder, scratch_path
from adtally.stores.report_store import ReportStore
from adtally.streaming.reports import ReportStream


class RehearsedCrash(Exception):
    """Raised to inject a failure into a job."""


def offline_report_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash and restart the batch job, and return a per-file summary of the stores.

    The first run writes half of the files and stops after marking only some of those as done.
    """
    reporter = Reporter(create_empty_store(spark), create_seeded_state(spark, data_dir))
    with restored_logs(spark, data_dir) as logs:
        _simulate_crash_while_marking(logs, reporter)
        restarted_reporter = _recreate_reporter(reporter)
        OfflineReportJob(logs, restarted_reporter).run()
    files = read_pending_lines(spark, data_dir).select("file_name").distinct()
    file_summary = restarted_reporter.source_summary().withColumnRenamed(
        "source", "file_name"
    )
    return files.join(file_summary, "file_name", "left").fillna(0)


def streaming_report_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash and restart the streaming job, and return its stored totals per advertiser and date.

    The second of three micro-batches fails after its output is written but before its progress is
    committed, and is replayed.
    """
    reporter = Reporter(create_empty_store(spark), create_seeded_state(spark, data_dir))
    with scratch_path(spark) as path:
        replay = MessageReplay(
            read_table(spark, data_dir, "ad_messages"), path, slices=3
        )
        replay.deliver()
        replay.catch_up(ReportStream(reporter).start)
        has_more = replay.deliver()
        _run_expecting_crash(
            partial(replay.catch_up, _CrashAfterWrite(reporter).start), has_more
        )
        restarted_reporter = _recreate_reporter(reporter)
        replay.deliver()
        replay.catch_up(ReportStream(restarted_reporter).start)
    return merge_partials(
        restarted_reporter.store.documents.read(), ["advertisersid", "reqdate"]
    )


def priced_report_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both jobs with margins and an external sink, and return the sink's aggregated contents.

    Each line is priced with the margins in effect at its arrival time. Each job crashes once after
    delivering a batch but before recording the delivery, and is then resumed.
    """
    sink_folder = Folder(spark, make_work_path(spark, "delivered"))
    sink_folder.create()
    sink = DocumentSink("json", {"path": sink_folder.path})
    load_table = partial(read_table, spark, data_dir)
    margins = MarginHistory(
        partial(load_table, "margin_documents"), partial(load_table, "log_files")
    )
    reporter = Reporter(
        create_empty_store(spark), create_empty_state(spark), margins, sink=sink
    )
    crashing_reporter = replace(
        reporter, sink=_CrashAfterDelivery(sink.format, sink.options)
    )

    with restored_logs(spark, data_dir) as logs:
        _run_expecting_crash(
            OfflineReportJob(logs, crashing_reporter).run, bool(logs.pending())
        )
        OfflineReportJob(logs, _recreate_reporter(reporter)).run()
    has_messages = not load_table("ad_messages").isEmpty()
    _run_expecting_crash(
        partial(run_over_messages, ReportStream(crashing_reporter), data_dir),
        has_messages,
    )
    run_over_messages(ReportStream(_recreate_reporter(reporter)), data_dir)

    file_name = when(col("job") == "batch", col("source")).alias("file_name")
    delivered = sink.read(spark).select("job", file_name, *GROUP_KEYS, *SUM_COLUMNS)
    return merge_partials(delivered, ["job", "file_name", *GROUP_KEYS])


def _simulate_crash_while_marking(logs: LogFolder, reporter: Reporter) -> None:
    if pending_logs := logs.pending():
        job = OfflineReportJob(
            logs, reporter, files_per_batch=len(pending_logs) // 2 + 1
        )
        batch = job.next_batch(pending_logs)
        job.store(batch)
        logs.mark_done(*batch.logs[: len(batch.logs) // 2])


def _run_expecting_crash(run_job: Callable[[], object], has_input: bool) -> None:
    """Run a job that is configured to crash.

    Raise if it has input but does not crash, since recovery would then go untested.
    """
    try:
        run_job()
    except RehearsedCrash:
        return
    except StreamingQueryException as error:
        if RehearsedCrash.__name__ in str(error):
            return
        raise
    if has_input:
        raise RuntimeError("the job ended without the rehearsed crash")


class _CrashAfterWrite(ReportStream):
    def write(self, batch_id: str, rows: DataFrame) -> None:
        super().write(batch_id, rows)
        raise RehearsedCrash(batch_id)


class _CrashAfterDelivery(DocumentSink):
    def send(self, batch_id: str, documents: DataFrame) -> None:
        super().send(batch_id, documents)
        raise RehearsedCrash(batch_id)


def _recreate_reporter(reporter: Reporter) -> Reporter:
    """Return a new reporter with the same configuration but none of the in-memory state."""
    spark = reporter.store.spark
    state = AudienceState(spark, reporter.audience.folder.path)
    return replace(
        reporter, store=ReportStore(spark, reporter.store.path), audience=state
    )
