"""Test that table writes are atomic and idempotent per batch."""

import json
import math
import shutil
from pathlib import Path
from threading import Event

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, lit, raise_error, when, xxhash64

from adtally import limits
from adtally.operators.totals import sum_columns
from adtally.schema import DOCUMENT_KEYS
from adtally.session import settings
from adtally.sources.tables import SCHEMAS
from adtally.stores import audience_state, distinct_table, keyed_table
from adtally.stores.audience_state import AudienceState
from adtally.stores.batch_table import BatchTable
from adtally.stores.dated_table import DatePartitionedTable
from adtally.stores.distinct_table import DeduplicatedTable
from adtally.stores.documents import export_documents, read_export
from adtally.stores.files import Folder
from adtally.stores.keyed_table import UpsertTable
from adtally.stores.plain import write_table
from tests.support import (
    assert_same_rows,
    get_query_plan,
    get_file_mtimes,
    frame,
    collect_sorted_tuples,
    parse_utc,
)


def ids(df):
    return [value for (value,) in collect_sorted_tuples(df)]


def make_failing_df(spark):
    """Return a DataFrame that raises an error when its last row is evaluated."""
    id_expr = when(col("id") < 9, col("id")).otherwise(raise_error(lit("broken")))
    return spark.range(10, numPartitions=2).select(id_expr.alias("id"))


def make_occurrences_df(spark, *keys):
    rows = [(key, "show", position) for position, key in enumerate(keys)]
    return frame(spark, rows, "row_key string, kind string, position int")


def collect_row_keys(df):
    return ids(df.select("row_key"))


def test_write_table_does_not_overwrite_existing_table(spark, tmp_path):
    path = str(tmp_path / "table")
    write_table(spark.range(2), path)
    with pytest.raises(FileExistsError):
        write_table(spark.range(5), path)
    assert ids(spark.read.parquet(path)) == [0, 1]


def test_append_is_idempotent_per_batch_id(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "id bigint")
    assert ids(table.read()) == []
    assert table.append("first", spark.range(2))
    assert not table.append("first", spark.range(5))
    assert table.append("second", spark.range(1))
    assert ids(table.read()) == [0, 0, 1]


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "id bigint")
    table.append("first", spark.range(1))
    with pytest.raises(PySparkException, match="broken"):
        table.append("second", make_failing_df(spark))
    with pytest.raises(PySparkException, match="broken"):
        table.rewrite(lambda _: make_failing_df(spark))
    assert not table.has("second")
    assert ids(table.read()) == [0]


def test_append_rejects_path_traversal_in_batch_id(spark, tmp_path):
    with pytest.raises(ValueError, match="batch id"):
        BatchTable(spark, str(tmp_path)).append("../other", spark.range(1))


def test_compaction_rewrites_only_new_batches_and_retains_batch_ids(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "id bigint")
    for batch_no in range(3):
        table.append(f"batch-{batch_no}", spark.range(batch_no, batch_no + 1))
        table.compact()
    assert ids(table.read()) == [0, 1, 2]
    assert ids(spark.read.parquet(str(tmp_path / "compacted-00000003"))) == [2]
    assert not table.append("batch-0", spark.range(9))
    superseded_dirs = [Path(folder).name for folder in table.superseded()]
    assert superseded_dirs == [
        "batch_id=batch-0",
        "batch_id=batch-1",
        "batch_id=batch-2",
    ]

    table.rewrite(lambda df: df.filter("id > 0"))
    assert ids(table.read()) == [1, 2]
    assert len(table.superseded()) == 6


def test_auto_compaction_merges_batch_schemas(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), compact_after=1)
    table.append("first", spark.sql("SELECT 1 AS id"))
    table.append("second", spark.sql("SELECT 2 AS id, 'added' AS note"))
    table.append("third", spark.sql("SELECT 3 AS id"))
    assert table.batch_ids() == ["third"]
    assert collect_sorted_tuples(table.read()) == [(1, None), (2, "added"), (3, None)]


def test_table_works_without_superseded_directories(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path / "whole"), "id bigint")
    table.append("first", spark.range(2))
    table.compact()
    table.rewrite(lambda df: df)
    superseded_dirs = [Path(folder).name for folder in table.superseded()]
    shutil.copytree(
        tmp_path / "whole", tmp_path / "[lean]", ignore=lambda *_: superseded_dirs
    )

    vacuumed_table = BatchTable(spark, str(tmp_path / "[lean]"), "id bigint")
    vacuumed_table.append("second", spark.range(2, 3))
    vacuumed_table.compact()
    assert ids(vacuumed_table.read()) == [0, 1, 2]
    assert [Path(folder).name for folder in vacuumed_table.superseded()] == [
        "batch_id=second"
    ]


def test_rewrite_preserves_concurrent_appends(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "id bigint")
    table.append("before", spark.range(2))

    def append_during_rewrite(df):
        table.append("meanwhile", spark.range(7, 8))
        return df.filter("id > 0")

    table.rewrite(append_during_rewrite)
    assert ids(table.read()) == [1, 7]


def test_only_one_concurrent_rewrite_commits(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "id bigint")
    table.append("first", spark.range(2))

    def compact_during_rewrite(df):
        table.compact()
        return df

    with pytest.raises(FileExistsError):
        table.rewrite(compact_during_rewrite)
    assert ids(table.read()) == [0, 1]


def test_failed_staged_write_removes_only_its_own_temp_files(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.write_text("_scratch-of-another-run/part", "kept")
    mtimes_before = get_file_mtimes(tmp_path)
    with pytest.raises(ZeroDivisionError), folder.staged("table") as staging_dir:
        folder.write_text(f"{staging_dir}/part", "half")
        raise ZeroDivisionError
    assert get_file_mtimes(tmp_path) == mtimes_before


@pytest.mark.parametrize("small_table_bytes", [keyed_table.SMALL_TABLE_BYTES, 0])
def test_totals_accumulate_across_compactions(
    spark, tmp_path, monkeypatch, small_table_bytes
):
    monkeypatch.setattr(keyed_table, "SMALL_TABLE_BYTES", small_table_bytes)
    schema = "key string, amount bigint"
    table = UpsertTable(spark, str(tmp_path), schema, ["key"], compact_after=1)
    batches = [
        [("a", 1), (None, 1), ("b", 1)],
        [("a", 2), ("a", 3)],
        [(None, 4)],
        [("a", 5)],
    ]
    for batch_no, rows in [*enumerate(batches), (1, batches[1])]:
        table.accumulate(
            f"batch-{batch_no}", frame(spark, rows, schema), *sum_columns("amount")
        )
    assert collect_sorted_tuples(table.read()) == [("a", 11), ("b", 1), (None, 5)]
    assert table.versions.read_batch("batch-3").count() == 1


@pytest.mark.parametrize("listed_periods", [distinct_table.MAX_LISTED_PERIODS, 1])
def test_rows_are_deduplicated_within_and_across_batches(
    spark, tmp_path, monkeypatch, listed_periods
):
    monkeypatch.setattr(distinct_table, "MAX_LISTED_PERIODS", listed_periods)
    table = DeduplicatedTable(
        spark, str(tmp_path), "id bigint", ["id"], compact_after=1
    )

    def add_batch(batch_id, *row_ids):
        batch_df = frame(
            spark, [(n, n // 10) for n in row_ids], "id bigint, period bigint"
        )
        return ids(table.add(batch_id, batch_df).select("id"))

    assert add_batch("first", 1, 1, 25) == [1, 25]
    assert add_batch("second", 1, 2) == [2]
    assert add_batch("empty") == []
    assert add_batch("third", 2, 25, 26) == [26]
    assert add_batch("second", 1, 2) == [2]
    assert ids(table.read().select("id")) == [1, 2, 25, 26]


@pytest.mark.parametrize("limit", [{}, {"compact_after": 0}, {"recent_bytes": 0}])
def test_audience_key_is_counted_as_new_only_once(spark, tmp_path, limit):
    state = AudienceState(spark, str(tmp_path / "the state's folder"), **limit)
    state.add("first", "job", make_occurrences_df(spark, "a", "b", "a"))
    state.add("second", "job", make_occurrences_df(spark, "b", "c"))
    state.add("first", "job", make_occurrences_df(spark, "a", "b", "a"))
    state.add("third", "job", make_occurrences_df(spark, "a", "c", "d"))
    state.await_compaction()
    added_keys = [
        collect_row_keys(state.read_batch(batch_id))
        for batch_id in ("first", "second", "third")
    ]
    assert added_keys == [["a", "b"], ["c"], ["d"]]
    assert collect_row_keys(state.read()) == ["a", "b", "c", "d"]
    assert bool(state.superseded()) == bool(limit)
    assert spark.catalog.listTables() == []


def test_key_added_by_concurrent_jobs_is_credited_once(spark, tmp_path):
    state, other_state = (AudienceState(spark, str(tmp_path)) for _ in range(2))

    def append_after_concurrent_write(batch_id, df, original_append=state.append):
        other_state.add("quick", "stream", make_occurrences_df(spark, "b", "c"))
        return original_append(batch_id, df)

    state.append = append_after_concurrent_write
    state.add("slow", "batch", make_occurrences_df(spark, "a", "b"))
    expected = [("a", "batch"), ("b", "stream"), ("c", "stream")]
    assert collect_sorted_tuples(state.credits().select("row_key", "job")) == expected
    state.compact()
    assert collect_sorted_tuples(state.read().select("row_key", "job")) == expected


def test_compacted_state_is_neither_shuffled_nor_broadcast(spark, tmp_path):
    state = AudienceState(spark, str(tmp_path))
    state.add("first", "job", make_occurrences_df(spark, "a"))
    state.compact()
    unseen_df = state.unseen(make_occurrences_df(spark, "a", "b"))
    plan = get_query_plan(unseen_df, "simple")
    assert plan.count("Exchange") == 1
    assert "Bucketed: true" in plan
    assert collect_row_keys(unseen_df) == ["b"]


def generate_ad_keys(spark, num_keys):
    """Generate audience keys spread across 100 ads, with prefixes ASS100 to ASS199."""
    key_expr = format_string(
        "ASS%d200001200001-%x", 100 + col("id") % 100, xxhash64("id")
    )
    return spark.range(num_keys).select(
        key_expr.alias("row_key"), F.now().alias("written_at")
    )


def test_state_scan_is_pruned_for_batch_with_few_ads(spark, tmp_path):
    state = AudienceState(spark, str(tmp_path), recent_bytes=1000)
    non_adaptive_config = {
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, non_adaptive_config):
        state.take_over(generate_ad_keys(spark, 1_000_000))
        assert state.parts() == (["compacted-00000001"], [], [])
        new_keys = ["ASS150200001200001-new", "ASS199200001200001-new"]
        unseen_df = state.unseen(
            make_occurrences_df(
                spark, generate_ad_keys(spark, 1).first().row_key, *new_keys
            )
        )
        assert sorted(row.row_key for row in unseen_df.collect()) == new_keys
    scan = unseen_df._jdf.queryExecution().executedPlan().collectLeaves().last()
    assert "Bucketed: true" in scan.toString()
    assert 0 < scan.metrics().apply("numOutputRows").value() < 150_000


def test_compaction_skips_much_larger_runs(spark, tmp_path):
    state = AudienceState(spark, str(tmp_path))
    state.take_over(generate_ad_keys(spark, 20_000))
    state.compact()
    for key in "ab":
        state.add(
            key,
            "job",
            make_occurrences_df(
                spark, "a", key, generate_ad_keys(spark, 1).first().row_key
            ),
        )
        state.compact()
    assert state.parts().current == ["compacted-00000001", "compacted-00000003"]
    assert collect_row_keys(state.credits()) == ["a", "b"]


def test_runs_with_different_bucket_counts_are_joined_without_shuffling_state(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(audience_state, "BUCKET_BYTES", 30_000)
    state = AudienceState(spark, str(tmp_path), recent_bytes=100_000)
    state.take_over(generate_ad_keys(spark, 20_000))
    state.add("first", "job", make_occurrences_df(spark, "a"))
    state.compact()
    unseen_df = state.unseen(make_occurrences_df(spark, "a", "b"))
    plan = get_query_plan(unseen_df, "simple")
    assert (plan.count("Exchange"), plan.count("Bucketed: true")) == (2, 2)
    assert collect_row_keys(unseen_df) == ["b"]


def test_background_compaction_does_not_block_new_batches(spark, tmp_path):
    state = AudienceState(spark, str(tmp_path), compact_after=0)
    resume_compaction = Event()

    def blocking_write(*args, original_write=state._write_compacted):
        assert resume_compaction.wait(timeout=120)
        original_write(*args)

    state._write_compacted = blocking_write
    for key in "abc":
        state.add(key, "job", make_occurrences_df(spark, "a", key))
    resume_compaction.set()
    state.await_compaction()
    assert state.batch_ids() == ["b", "c"]
    assert collect_row_keys(state.read()) == ["a", "b", "c"]


@pytest.mark.parametrize("broadcast_bytes", [1000, 0])
def test_small_batch_is_broadcast_to_filter_recent_keys(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(audience_state, "FEW_BATCHES", 0)
    state = AudienceState(spark, str(tmp_path))
    with settings(spark, {limits.BROADCAST_BYTES: str(broadcast_bytes)}):
        state.add("first", "job", make_occurrences_df(spark, "a", "b"))
        state.compact()
        state.add("second", "job", make_occurrences_df(spark, "b", "c", "d"))
        unseen_df = state.unseen(make_occurrences_df(spark, "a", "c", "e"))
    assert ("BroadcastHashJoin" in get_query_plan(unseen_df, "simple")) == bool(
        broadcast_bytes
    )
    assert collect_row_keys(unseen_df) == ["e"]


def test_restating_dates_leaves_other_partitions_unchanged(spark, tmp_path):
    schema = "reqdate string, id bigint"
    table = DatePartitionedTable(spark, str(tmp_path), schema)
    dates = ["20240301", "20240302", "20240303", "../2024:", None]
    table.create(frame(spark, [(date, 0) for date in dates], schema))
    mtimes_before = get_file_mtimes(tmp_path)
    for _ in range(2):
        table.restate(
            dates[1:3], frame(spark, [("20240302", 1), ("20240301", 1)], schema)
        )
    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()
    assert collect_sorted_tuples(table.read()) == [
        ("../2024:", 0),
        ("20240301", 0),
        ("20240302", 1),
        (None, 0),
    ]
    assert [table.read_date(date).count() for date in dates] == [1, 1, 0, 1, 1]
    assert len(table.read_date("20240301").inputFiles()) == 1
    with pytest.raises(ValueError, match="real"):
        table.restate(["20240230"], table.read())


def test_json_export_uses_published_keys_and_round_trips(spark, tmp_path):
    now = parse_utc("2024-04-03 09:05:59")
    document = (
        1,
        "batch",
        now,
        "007",
        "",
        " é",
        None,
        "3:",
        1,
        2,
        3,
        4,
        math.inf,
        0.1,
        5,
        6,
    )
    reports_df = frame(spark, [document], SCHEMAS["stored_reports"])
    export_path = export_documents(reports_df, str(tmp_path), now)
    (text,) = [
        part.read_text("utf-8") for part in (tmp_path / "202404030905").glob("*.json")
    ]
    expected_values = [
        1,
        "007",
        "",
        " é",
        None,
        "3:",
        1,
        2,
        3,
        4,
        "Infinity",
        0.1,
        5,
        6,
    ]
    assert json.loads(text) == dict(
        zip(["_id", *DOCUMENT_KEYS], expected_values, strict=True)
    )
    assert_same_rows(
        read_export(spark, export_path), reports_df.drop("batch_id", "written_at")
    )
