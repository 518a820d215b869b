"""Tests for the offline batch job, using directories of synthetic logs."""

import gzip

import pytest
from py4j.protocol import Py4JJavaError

from adtally import limits
from adtally.jobs.offline import OfflineReportJob, run_offline_report
from adtally.jobs.reporter import Reporter
from adtally.jobs.upkeep import HourlyTotals
from adtally.reports.sql_reports import ReportSet
from adtally.session import settings
from adtally.sources.log_folder import LogFolder
from adtally.stores.audience_state import AudienceState
from adtally.stores.files import Folder
from adtally.stores.keyed_table import UpsertTable
from adtally.stores.report_store import ReportStore
from tests.support import get_file_mtimes, frame, line, collect_sorted_tuples, write_log


class Crash(Exception):
    pass


@pytest.fixture
def logs(tmp_path):
    log_dir = tmp_path / "logs"
    write_log(log_dir / "a.log", line(), line(), "cut")
    write_log(log_dir / "b.log", line(), line(uuid="u2", requestmode="3"))
    write_log(log_dir / "empty.log")
    write_log(log_dir / "old.log.done", line(uuid="u9"))
    return log_dir


def make_reporter(spark, base_dir, **options):
    store = ReportStore(spark, str(base_dir / "store"))
    return Reporter(store, AudienceState(spark, str(base_dir / "state")), **options)


# Per file: documents, quarantined lines, impressions, clicks, cost and new audience keys.
EXPECTED_SUMMARY = [("a.log", 1, 1, 2, 0, 1.0, 2), ("b.log", 1, 0, 1, 1, 1.0, 2)]


def test_pending_files_are_processed_exactly_once(spark, tmp_path, logs):
    paths = [str(tmp_path / name) for name in ("logs", "store", "state")]
    assert run_offline_report(spark, *paths) == 3
    assert all(path.name.endswith(".log.done") for path in logs.iterdir())
    reporter = make_reporter(spark, tmp_path)
    assert collect_sorted_tuples(reporter.source_summary()) == EXPECTED_SUMMARY
    quarantined_df = reporter.store.quarantine.read().select("source", "line", "reason")
    assert collect_sorted_tuples(quarantined_df) == [("a.log", "cut", "short")]

    mtimes_before = get_file_mtimes(tmp_path)
    assert run_offline_report(spark, *paths) == 0
    assert get_file_mtimes(tmp_path) == mtimes_before

    write_log(logs / "a.log", line(), line(uuid="u3"))
    assert run_offline_report(spark, *paths) == 1
    assert collect_sorted_tuples(
        reporter.totals().select("isshowsum", "newaudiencesum")
    ) == [(5, 3)]


def test_results_are_independent_of_batch_size(spark, tmp_path, logs):
    reporter = make_reporter(spark, tmp_path)
    OfflineReportJob(LogFolder(spark, str(logs)), reporter, files_per_batch=1).run()
    assert collect_sorted_tuples(reporter.source_summary()) == EXPECTED_SUMMARY


def test_batch_ends_when_byte_limit_is_reached(spark, tmp_path, logs):
    reporter = make_reporter(spark, tmp_path)
    with settings(
        spark, {limits.LOG_BYTES_PER_BATCH: str((logs / "a.log").stat().st_size)}
    ):
        OfflineReportJob(LogFolder(spark, str(logs)), reporter).run()
    assert len(reporter.store.documents.batch_ids()) == 2
    assert collect_sorted_tuples(reporter.source_summary()) == EXPECTED_SUMMARY


@pytest.mark.parametrize(
    "step",
    ["/progress/", "/quarantine/", "/state/", "/reports/", "/documents/", "b.log.done"],
)
def test_crash_at_any_step_causes_no_data_loss_or_duplicates(
    spark, tmp_path, logs, monkeypatch, step
):
    def make_job():
        reports = ReportSet({"new": "SELECT sum(newaudience) AS n FROM adloginfo"})
        reporter = make_reporter(spark, tmp_path, reports=reports)
        return OfflineReportJob(LogFolder(spark, str(logs)), reporter)

    def crashing_move(folder, name, target, original_move=Folder.move):
        if step in (folder / target).partition(tmp_path.name)[2]:
            raise Crash
        original_move(folder, name, target)

    with monkeypatch.context() as patched, pytest.raises(Crash):
        patched.setattr(Folder, "move", crashing_move)
        make_job().run()
    assert (logs / "b.log").exists()

    write_log(logs / "c.log", line(uuid="u2"))
    restarted_job = make_job()
    restarted_job.run()
    assert restarted_job.logs.pending() == []
    assert collect_sorted_tuples(restarted_job.reporter.source_summary()) == [
        *EXPECTED_SUMMARY,
        ("c.log", 1, 0, 1, 0, 0.5, 0),
    ]
    expected_new_audience = [
        ("a.log", 1),
        ("b.log", 1),
        ("c.log", 0),
        ("empty.log", None),
    ]
    assert (
        collect_sorted_tuples(restarted_job.reporter.results("new"))
        == expected_new_audience
    )


def test_cache_eviction_between_writes_does_not_change_results(
    spark, tmp_path, logs, monkeypatch
):
    def move_and_clear_cache(folder, name, target, original_move=Folder.move):
        original_move(folder, name, target)
        spark.catalog.clearCache()

    monkeypatch.setattr(Folder, "move", move_and_clear_cache)
    reports = ReportSet({"new": "SELECT sum(newaudience) AS n FROM adloginfo"})
    reporter = make_reporter(spark, tmp_path, reports=reports)
    OfflineReportJob(LogFolder(spark, str(logs)), reporter).run()
    assert collect_sorted_tuples(reporter.source_summary()) == EXPECTED_SUMMARY
    assert collect_sorted_tuples(reporter.results("new")) == [
        ("a.log", 1),
        ("b.log", 1),
        ("empty.log", None),
    ]


def test_non_utf8_log_is_processed(spark, tmp_path, logs):
    (logs / "c.log").write_bytes(
        line(cityname="港城", uuid="设备").encode("gbk") + b"\n\xff\xfe"
    )
    reporter = make_reporter(spark, tmp_path)
    OfflineReportJob(LogFolder(spark, str(logs)), reporter).run()
    assert collect_sorted_tuples(reporter.source_summary()) == [
        *EXPECTED_SUMMARY,
        ("c.log", 1, 1, 1, 0, 0.5, 2),
    ]


@pytest.mark.parametrize("delivered_again", [True, False])
def test_job_resumes_after_corrupt_log_is_replaced_or_excluded(
    spark, tmp_path, logs, delivered_again
):
    # Truncate the gzip file to simulate corruption.
    gzip_bytes = gzip.compress(line(uuid="u3").encode())
    (logs / "c.log.gz").write_bytes(gzip_bytes[:-20])
    reporter = make_reporter(spark, tmp_path)
    job = OfflineReportJob(LogFolder(spark, str(logs)), reporter)
    with pytest.raises(Py4JJavaError, match="c.log.gz"):
        job.run()

    if delivered_again:
        (logs / "c.log.gz").write_bytes(gzip_bytes)
    else:
        (logs / "c.log.gz").rename(logs / "_c.log.gz")
    job.run()
    repaired_summary = [("c.log.gz", 1, 0, 1, 0, 0.5, 2)] if delivered_again else []
    assert collect_sorted_tuples(reporter.source_summary()) == [
        *EXPECTED_SUMMARY,
        *repaired_summary,
    ]


def test_hourly_totals_apply_each_file_exactly_once_after_crash(
    spark, tmp_path, monkeypatch
):
    def apply_files(*file_names):
        lines_df = frame(
            spark,
            [(name, line()) for name in file_names],
            "file_name string, line string",
        )
        HourlyTotals(spark, str(tmp_path)).apply(lines_df)

    def crash(*_):
        raise Crash

    with monkeypatch.context() as patched, pytest.raises(Crash):
        patched.setattr(UpsertTable, "accumulate", crash)
        apply_files("a.log", "a.log")
    apply_files("a.log", "a.log", "b.log")
    apply_files("b.log")
    totals = HourlyTotals(spark, str(tmp_path))
    assert collect_sorted_tuples(totals.table.read().select("isshowsum")) == [(3,)]
    assert collect_sorted_tuples(totals.applied_files()) == [("a.log",), ("b.log",)]
