"""Tests for subscriptions, margin history, external sinks and the archive, using synthetic data."""

import math
from dataclasses import replace

import pytest
from pyspark.sql.functions import raise_error
from pyspark.sql.streaming import DataStreamReader

from adtally import limits
from adtally.jobs.margins import MarginHistory
from adtally.jobs.offline import OfflineReportJob
from adtally.jobs.reporter import Reporter
from adtally.plans import recovery, report_jobs
from adtally.plans.sql import expand_sql_terms
from adtally.reports.sql_reports import ReportSet
from adtally.session import settings
from adtally.sources.log_folder import LogFolder
from adtally.sources.messages import Subscription, from_stored_messages
from adtally.sources.tables import SCHEMAS
from adtally.stores.archive import RecordArchive
from adtally.stores.audience_state import AudienceState
from adtally.stores.documents import DocumentSink
from adtally.stores.report_store import ReportStore
from adtally.streaming.reports import LogFolderTotals, ReportStream, TopicConsumer
from tests.support import (
    assert_same_rows,
    get_query_plan,
    get_file_mtimes,
    frame,
    line,
    make_message,
    query_tables,
    make_record,
    collect_sorted_tuples,
    parse_utc,
    write_log,
    write_part,
    write_tables,
)


class Crash(Exception):
    pass


def crash(*_, **options):
    raise Crash(options)


def make_reporter(spark, path, **options):
    store = ReportStore(spark, f"{path}/store")
    state = AudienceState(spark, f"{path}/state")
    return Reporter(store, state, **options)


def crash_after_delivery(monkeypatch, reporter, run_job):
    with monkeypatch.context() as patched, pytest.raises(Crash):
        patched.setattr(reporter.store.documents, "append", crash)
        run_job()


def fail_on_read(lines_df):
    return lines_df.withColumn(
        "line", raise_error("the lines were read again").cast("string")
    )


@pytest.fixture
def sink(tmp_path):
    return DocumentSink("json", {"path": str(tmp_path / "outside")})


@pytest.fixture
def stopped_job(spark, tmp_path, monkeypatch, sink):
    """Return a batch job that delivered two logs to the sink but crashed before committing."""
    write_log(tmp_path / "logs/a.log", line(), line(), line(requestdate=""), "")
    write_log(tmp_path / "logs/b.log", line())
    reporter = make_reporter(spark, tmp_path, sink=sink)
    job = OfflineReportJob(LogFolder(spark, str(tmp_path / "logs")), reporter)
    crash_after_delivery(monkeypatch, reporter, job.run)
    return job


def test_subscription_configures_kafka_source_with_rate_limit(spark, monkeypatch):
    monkeypatch.setattr(DataStreamReader, "load", crash)
    source = "kafka://broker.example:9092"
    extra_options = {"minPartitions": "3"}
    with pytest.raises(Crash) as exc_info:
        Subscription(source, "reports", ["a", "b"], 500, extra_options).open(spark, "")
    assert exc_info.value.args[0] == {
        "format": "kafka",
        "kafka.bootstrap.servers": "broker.example:9092",
        "kafka.group.id": "reports",
        "subscribe": "a,b",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "500",
        "minPartitions": "3",
    }
    with settings(spark, {limits.MESSAGES_PER_BATCH: "77"}):
        options = Subscription(source, "reports", ["a"]).kafka_options(spark)
    assert options["maxOffsetsPerTrigger"] == "77"


def test_backlog_is_consumed_exactly_once_in_bounded_batches(spark, usual):
    sql = """
        SELECT topic, partition_no, count(*) AS deliveries,
               count(*) FILTER (reason IS NULL) AS reported,
               coalesce(sum(cost) FILTER (reason IS NULL), 0) AS cost,
               max(msg_offset) AS last_offset
        FROM checked_messages WHERE topic IN ('ad-log-main', 'ad-log-edge') GROUP BY 1, 2
    """
    progress_df = report_jobs.stream_topic_catchup(spark, usual)
    expected_df = query_tables(usual, expand_sql_terms(sql))
    assert_same_rows(progress_df.drop("batches", "largest_batch"), expected_df)
    ((batch_limit,),) = collect_sorted_tuples(
        query_tables(usual, "SELECT ceil(count(*) / 4) FROM ad_messages")
    )
    batch_counts, max_batch_sizes = zip(
        *collect_sorted_tuples(progress_df.select("batches", "largest_batch"))
    )
    assert max(batch_counts) >= 3 and max(max_batch_sizes) == batch_limit


def test_consumer_filters_topics_and_applies_margin_updates(spark, tmp_path):
    responses = [(1, parse_utc("2024-04-03 13:00:00"), '{"7": 0.5}')]
    margins = MarginHistory(
        lambda: frame(spark, responses, SCHEMAS["margin_documents"])
    )
    subscription = Subscription(
        str(tmp_path / "inbox"), "reports", ["main"], max_rows=2
    )
    job = TopicConsumer(make_reporter(spark, tmp_path, margins=margins), subscription)

    def publish_and_consume(*hours):
        messages = [
            make_message(hour, line(), f"2024-04-03 {hour}:00:00") for hour in hours
        ]
        write_part(
            tmp_path / "inbox", "ad_messages", [*messages, ("other", *messages[0][1:])]
        )
        job.start(job.messages()).awaitTermination()

    publish_and_consume(12, 13)
    responses += [
        (2, parse_utc("2024-04-03 14:00:00"), "<html>"),
        (3, parse_utc("2024-04-03 15:00:00"), "cut"),
    ]
    responses += [(4, parse_utc("2024-04-03 15:00:00"), '{"7": 0.75}')]
    publish_and_consume(14, 15)
    payments_df = job.reporter.store.documents.read().select("source", "paymentsum")
    assert [payment for _, payment in collect_sorted_tuples(payments_df)] == [
        0.5,
        1.0,
        0.5,
        2.0,
    ]
    assert collect_sorted_tuples(job.progress()) == [("main", 0, 4, 4, 2.0, 15, 2, 2)]


def test_file_sink_has_no_duplicates_after_crash(spark, tmp_path, monkeypatch):
    write_log(tmp_path / "logs/a.log", line(), line(requestdate=""))
    sink = DocumentSink("json", {"path": str(tmp_path / "outside")})
    reporter = make_reporter(spark, tmp_path, sink=sink)
    job = OfflineReportJob(LogFolder(spark, str(tmp_path / "logs")), reporter)
    with monkeypatch.context() as patched, pytest.raises(Crash):
        patched.setattr(reporter.store.documents, "append", crash)
        job.run()
    assert sink.read(spark).count() == 2
    job.run()
    assert_same_rows(sink.read(spark), reporter.store.documents.read())


def test_documents_are_not_reaggregated_for_sink(spark, tmp_path, monkeypatch, sink):
    plans = []
    monkeypatch.setattr(
        DocumentSink, "send", lambda _, __, df: plans.append(get_query_plan(df))
    )
    write_log(tmp_path / "logs/a.log", line())
    reporter = make_reporter(spark, tmp_path, sink=sink)
    OfflineReportJob(LogFolder(spark, str(tmp_path / "logs")), reporter).run()
    assert len(plans) == 1 and "Aggregate" not in plans[0]


def test_logs_are_not_reread_after_delivery(
    spark, tmp_path, monkeypatch, sink, stopped_job
):
    reporter = stopped_job.reporter
    original_read = stopped_job.logs.read
    assert reporter.store.documents.read().isEmpty()
    monkeypatch.setattr(
        stopped_job.logs, "read", lambda logs: fail_on_read(original_read(logs))
    )
    assert stopped_job.run() == 2
    expected_summary = [("a.log", 2, 1, 3, 0, 1.5, 2), ("b.log", 1, 0, 1, 0, 0.5, 0)]
    assert collect_sorted_tuples(reporter.source_summary()) == expected_summary
    assert_same_rows(sink.read(spark), reporter.store.documents.read())
    assert not get_file_mtimes(tmp_path / "store/documents/_drafts")


def test_messages_are_not_reread_after_delivery(spark, tmp_path, monkeypatch, sink):
    responses = [(1, parse_utc("2024-04-03 13:00:00"), '{"7": 0.5, "8": 1}')]
    margins = MarginHistory(
        lambda: frame(spark, responses, SCHEMAS["margin_documents"])
    )
    job = ReportStream(make_reporter(spark, tmp_path, margins=margins, sink=sink))
    # Synthetic edge-case and malformed messages. The first is delivered twice.
    payloads = [line(), line(advertisersid="8"), line(advertisersid="", requestdate="")]
    payloads += [line(requestmode="two"), "", None]
    messages = [
        make_message(offset, payload) for offset, payload in enumerate(payloads)
    ]
    write_part(tmp_path / "inbox", "ad_messages", [*messages, messages[0]])
    messages_df = from_stored_messages(spark.read.parquet(str(tmp_path / "inbox")))
    crash_after_delivery(
        monkeypatch, job.reporter, lambda: job.write("stream-0", messages_df)
    )
    for _ in range(2):
        job.write("stream-0", fail_on_read(messages_df))
    stored_df = job.reporter.store.documents.read()
    expected_payments = [
        ("", None, 0.5),
        ("7", "20240403", 2.0),
        ("8", "20240403", math.inf),
    ]
    assert (
        collect_sorted_tuples(
            stored_df.select("advertisersid", "reqdate", "paymentsum")
        )
        == expected_payments
    )
    assert collect_sorted_tuples(
        job.reporter.store.quarantine.read().select("reason")
    ) == [("bad_int",)]
    assert_same_rows(sink.read(spark), stored_df)


def test_log_replaced_after_delivery_is_stored_once(tmp_path, stopped_job):
    write_log(tmp_path / "logs/b.log", line(), line())
    stopped_job.run()
    impressions_df = stopped_job.reporter.source_summary().select("source", "isshowsum")
    assert collect_sorted_tuples(impressions_df) == [("a.log", 3), ("b.log", 2)]


def test_report_added_after_delivery_still_processes_batch(stopped_job):
    reports = ReportSet({"lines": "SELECT count(*) AS n FROM adloginfo"})
    reporter = replace(stopped_job.reporter, reports=reports)
    OfflineReportJob(stopped_job.logs, reporter).run()
    assert collect_sorted_tuples(reporter.results("lines")) == [
        ("a.log", 3),
        ("b.log", 1),
    ]


def test_recovery_drill_fails_without_injected_crash(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(recovery._CrashAfterDelivery, "send", DocumentSink.send)
    data_dir = write_tables(tmp_path, log_lines=[("a.log", 0, line())])
    with pytest.raises(RuntimeError, match="without the rehearsed crash"):
        recovery.priced_report_delivery(spark, data_dir)


def test_log_split_across_batches_counts_as_one_file(spark, tmp_path):
    for name in ("a.log/part-0", "a.log/part-1", "b.log"):
        write_log(tmp_path / "logs" / name, line())
    job = LogFolderTotals(spark, str(tmp_path / "job"))
    with settings(spark, {limits.BYTES_PER_BATCH: "1"}):
        job.start(LogFolder(spark, str(tmp_path / "logs")).watch()).awaitTermination()
    assert len(job.quarantine.batch_ids()) == 3
    assert collect_sorted_tuples(job.read().select("isshowsum", "file_count")) == [
        (3, 2)
    ]


def test_archive_load_is_idempotent_and_preserves_existing_data(spark, tmp_path):
    archive = RecordArchive(spark, str(tmp_path))
    existing_rows = [
        (record_id, *make_record().values()) for record_id in (0, 2**63 - 1)
    ]
    archive.take_over(frame(spark, existing_rows, SCHEMAS["ad_records"]))
    lines = [
        ("b.done", 9, "second"),
        ("b.done", 2, "first"),
        ("c.log", 0, "x"),
        ("a.done", 0, "x"),
    ]
    assert archive.load(frame(spark, lines[:3], SCHEMAS["log_lines"])) == 2
    mtimes_before = get_file_mtimes(tmp_path)
    assert [
        archive.load(frame(spark, lines, SCHEMAS["log_lines"])) for _ in range(2)
    ] == [1, 0]
    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()
    assert archive.read().select("record_id").distinct().count() == 5
    sorted_rows = collect_sorted_tuples(
        archive.loaded().select("record_id", "sessionid")
    )
    assert [sessionid for _, sessionid in sorted_rows] == ["first", "second", "x"]
