"""Test the log folder, message stream and margin service sources. All test data is synthetic."""

import gzip
import io
import os
from urllib.error import URLError

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import spark_partition_id

from adtally.jobs.margins import MarginDimension, MarginFeed, load_all_margins
from adtally.sources import log_folder, margin_service
from adtally.sources.log_folder import LogFolder, log_name, restore_logs
from adtally.sources.margin_service import fetch_document, parse_margin_entries
from adtally.sources.messages import MessageReplay, from_kafka
from adtally.sources.tables import SCHEMAS
from adtally.streaming.reports import LogFolderTotals
from tests.support import (
    assert_same_rows,
    frame,
    line,
    make_message,
    collect_sorted_tuples,
    parse_utc,
    write_log,
)


def documents(spark, *bodies):
    rows = [
        (fetch_id, parse_utc("2024-04-01 00:00:00"), body)
        for fetch_id, body in enumerate(bodies)
    ]
    return frame(spark, rows, SCHEMAS["margin_documents"])


def test_pending_logs_include_files_directories_and_archives(spark, tmp_path):
    for name in [
        "b [1].log",
        "a.DONE",
        "day/part-0",
        "c.done",
        "_upload",
        ".d",
        "e._COPYING_",
    ]:
        write_log(tmp_path / name, name)
    (tmp_path / "z.gz").write_bytes(gzip.compress(b"packed\r\n"))
    folder = LogFolder(spark, str(tmp_path))
    assert [log.name for log in folder.pending()] == [
        "a.DONE",
        "b [1].log",
        "day",
        "z.gz",
    ]
    assert collect_sorted_tuples(folder.read(folder.pending())) == [
        ("a.DONE", "a.DONE"),
        ("b [1].log", "b [1].log"),
        ("day", "day/part-0"),
        ("z.gz", "packed"),
    ]


def test_large_archive_is_repartitioned(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(log_folder, "LARGE_ARCHIVE_BYTES", 0)
    (tmp_path / "a.gz").write_bytes(gzip.compress(b"same\n" * 80))
    folder = LogFolder(spark, str(tmp_path))
    lines_df = folder.read(folder.pending())
    assert collect_sorted_tuples(lines_df) == [("a.gz", "same")] * 80
    assert lines_df.select(spark_partition_id()).distinct().count() == 8


def test_missing_log_folder_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        LogFolder(spark, str(tmp_path / "mistyped")).pending()


def test_mark_done_does_not_overwrite_processed_log(spark, tmp_path):
    folder = LogFolder(spark, str(tmp_path))
    for text in ("first", "second"):
        write_log(tmp_path / "a.log", text)
        folder.mark_done(*folder.pending())
    processed_logs = {path.name: path.read_text() for path in tmp_path.iterdir()}
    assert processed_logs == {"a.log.done": "first\n", "a.log.2.done": "second\n"}


def test_restored_logs_round_trip(spark, tmp_path):
    names = ["50%+1=%41.log", "_under", "a b/c:d", "日志"]
    rows = [(name, text) for name in names for text in ["", "a\nb\r", "c\x1e", "c\x1e"]]
    lines_df = frame(spark, rows, "file_name string, line string")
    folder = restore_logs(lines_df, str(tmp_path / "logs"))
    assert [log_name(log) for log in folder.pending()] == names
    assert_same_rows(folder.read(folder.pending()), lines_df)


@pytest.mark.parametrize(
    "row", [("", "text"), ("a._COPYING_", "text"), ("a.log", "a\x1e\nb")]
)
def test_restore_rejects_logs_that_cannot_round_trip(spark, tmp_path, row):
    with pytest.raises(PySparkException, match="cannot be restored"):
        restore_logs(
            frame(spark, [row], "file_name string, line string"), str(tmp_path / "logs")
        )


def test_file_stream_processes_each_pending_file_once_regardless_of_age(
    spark, tmp_path
):
    inbox = LogFolder(spark, str(tmp_path / "inbox"))
    job = LogFolderTotals(spark, str(tmp_path / "job"))
    write_log(tmp_path / "inbox/a.log", line(), line(), "cut")
    # This file is not valid gzip, so the job would fail if it tried to read it.
    write_log(tmp_path / "inbox/old.done/part.gz", "unreadable")
    job.start(inbox.watch()).awaitTermination()
    write_log(tmp_path / "inbox/b.log", line())
    os.utime(tmp_path / "inbox/b.log", (1e9, 1e9))
    for _ in range(2):
        job.start(inbox.watch()).awaitTermination()
    assert collect_sorted_tuples(job.read().select("isshowsum", "file_count")) == [
        (3, 2)
    ]
    assert collect_sorted_tuples(job.quarantine.read()) == [
        ("a.log", "cut", 1, "short")
    ]


def test_from_kafka_maps_records_to_message_schema(spark):
    kafka_df = spark.sql(
        "SELECT binary('key') AS key, binary('a,é') AS value, 'main' AS topic, 3 AS partition, "
        "7L AS offset, timestamp_seconds(0) AS timestamp, 0 AS timestampType"
    )
    schema = (
        "topic string, partition_no bigint, msg_offset bigint, arrived_at timestamp"
    )
    expected = [("main", 3, 7, parse_utc("1970-01-01 00:00:00"), "a,é")]
    assert_same_rows(
        from_kafka(kafka_df), frame(spark, expected, f"{schema}, line string")
    )


def test_replay_delivers_all_messages_in_arrival_order(spark, tmp_path):
    messages = [
        make_message(n, None, f"2024-04-03 10:{n * 7 % 60:02d}:00") for n in range(60)
    ]
    batches = []

    def record_batch(batch_df, _):
        batches.append(sorted(row.arrived_at for row in batch_df.collect()))

    def start_query(stream_df):
        writer = stream_df.writeStream.foreachBatch(record_batch).trigger(
            availableNow=True
        )
        return writer.start(checkpointLocation=str(tmp_path / "checkpoint"))

    messages_df = frame(spark, messages, SCHEMAS["ad_messages"])
    MessageReplay(messages_df, str(tmp_path / "replay"), slices=3).play(start_query)
    arrival_times = [arrived_at for batch in batches for arrived_at in batch]
    assert (len(batches), len(arrival_times)) == (3, 60)
    assert arrival_times == sorted(arrival_times)


def test_margin_documents_must_be_strict_json_objects(spark):
    invalid_bodies = [
        None,
        "",
        "[{}]",
        "1",
        '{"a": 1',
        '{"a": 1} x',
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 1,}',
    ]
    invalid_bodies += [
        '{"a": 01}',
        '{"a": .5}',
        '{"a": "\\x"}',
        '{"a\n": 1}',
        '{"a": 1}, {"end": 0}]',
    ]
    entries_df = parse_margin_entries(documents(spark, *invalid_bodies))
    assert collect_sorted_tuples(entries_df.select("good", "problem")) == [
        (False, "bad_body")
    ] * len(invalid_bodies)


def test_only_numeric_json_values_are_parsed_as_margins(spark):
    body = '{"a": 1, "a": 0.2, " a": -1e1, "\\u00e9": 0, "b": 0.1, "b": "0.3", "c": {"d": 1}}'
    entries_df = parse_margin_entries(documents(spark, body, "{}"))
    assert collect_sorted_tuples(
        entries_df.filter("good").select("advertiser_id", "margin", "problem")
    ) == [
        (" a", -10.0, None),
        ("a", 0.2, None),
        ("b", None, "not_a_number"),
        ("c", None, "not_a_number"),
        ("é", 0.0, None),
        (None, None, None),
    ]


def test_fetch_document_reads_from_file_or_url(spark, tmp_path, monkeypatch):
    body = '{\n"7": 0.2}'
    (tmp_path / "margins.json").write_text(body)
    monkeypatch.setattr(
        margin_service, "urlopen", lambda *_, **__: io.BytesIO(body.encode())
    )
    for location in (str(tmp_path / "margins.json"), "https://margins.example/current"):
        assert collect_sorted_tuples(
            fetch_document(spark, location).select("body")
        ) == [(body,)]


def test_replayed_batch_reuses_original_margins(spark, tmp_path, caplog):
    bodies = ['{"7": 0.2, "8": "high"}', "<html>"]

    def fake_fetch():
        if not bodies:
            raise URLError("unreachable")
        return documents(spark, '{"7": 0.9}', bodies.pop(0))

    feed = MarginFeed(spark, str(tmp_path), fake_fetch)
    assert collect_sorted_tuples(feed.margins_for("first")) == [("7", 0.2)]
    assert feed.margins_for("second") is None
    assert collect_sorted_tuples(feed.margins_for("first")) == [("7", 0.2)]
    assert "1 margins for first are no numbers" in caplog.text
    assert "second has no good margin document" in caplog.text
    with pytest.raises(URLError):
        feed.margins_for("third")


def test_malformed_documents_are_quarantined(spark, tmp_path):
    quarantine_path = str(tmp_path / "quarantine")
    load_all_margins(
        documents(spark, "{}", "<html>"), str(tmp_path / "table"), quarantine_path
    )
    assert collect_sorted_tuples(
        spark.read.parquet(quarantine_path).select("fetch_id", "body")
    ) == [(1, "<html>")]


def test_margin_dimension_upsert_is_idempotent(spark, tmp_path):
    dimension = MarginDimension(spark, str(tmp_path))
    for batch_id in ("first", "again"):
        dimension.apply(
            batch_id, documents(spark, '{"7": 0.2, "8": 0.1}', '{"7": 0.3}', "cut")
        )
        assert collect_sorted_tuples(dimension.read()) == [("7", 0.3, 1), ("8", 0.1, 0)]
