"""Tests for deduplicating an archive of synthetic records."""

import re

import pytest
from pyspark.sql.functions import col, unhex

from adtally.operators.records import from_columns
from adtally.reports.quality import deduplicate_records
from adtally.schema import LOG_FIELDS
from adtally.sources.tables import SCHEMAS
from tests.support import (
    make_archive_df,
    make_archive_rows,
    get_query_plan,
    frame,
    line,
    make_record,
    collect_sorted_tuples,
)


def get_shuffle_metrics(df):
    """Execute `df` and return the size in bytes and row count of its single shuffle stage."""
    df.collect()
    stage_pattern = r"ShuffleQueryStage \(\d+\), Statistics\(sizeInBytes=(\S+) (\w+), rowCount=(\S+)\)"
    ((size, unit, row_count),) = re.findall(stage_pattern, get_query_plan(df))
    return float(size) * 1024 ** ["B", "KiB", "MiB"].index(unit), float(row_count)


def test_shuffle_bytes_per_record_are_close_to_raw_line_size(spark):
    records = [make_record(sessionid=f"s{i}", appname="a, b") for i in range(100)]
    shuffle_bytes, row_count = get_shuffle_metrics(
        deduplicate_records(make_archive_df(spark, records))
    )
    assert row_count == 100 and shuffle_bytes / row_count < 1.5 * len(line())


def test_hot_key_duplicates_are_aggregated_before_shuffle(spark):
    records_df = make_archive_df(spark, [make_record()] * 1000)
    _, row_count = get_shuffle_metrics(deduplicate_records(records_df))
    assert row_count <= records_df.rdd.getNumPartitions()


@pytest.mark.parametrize("mark", [",", "\x1f", "\0", "\n", "\\", "设"])
def test_preserves_field_boundaries_with_special_characters(spark, mark):
    records = [
        make_record(appid=f"a{mark}b", appname="c"),
        make_record(appid="a", appname=f"b{mark}c"),
        make_record(sessionid="", rate="", cnywinprice=""),
        dict.fromkeys(LOG_FIELDS, ""),
    ]
    deduped_df = deduplicate_records(make_archive_df(spark, records * 2)).drop(
        "excess_cost"
    )
    assert collect_sorted_tuples(deduped_df) == [
        (*row, 2) for row in make_archive_rows(records)
    ]


def test_detects_duplicates_despite_padding_nulls_and_repeated_ids(spark):
    ids_and_names = [(3, None), (2, ""), (2, ""), (None, " \x1f"), (2, "a"), (4, "A")]
    rows = [
        (record_id, *make_record(appname=name).values())
        for record_id, name in ids_and_names
    ]
    deduped_df = deduplicate_records(
        from_columns(frame(spark, rows, SCHEMAS["ad_records"]))
    )
    expected = [(2, "", 4, 1.5), (2, "a", 1, 0.0), (4, "A", 1, 0.0)]
    assert (
        collect_sorted_tuples(
            deduped_df.select("record_id", "appname", "copies", "excess_cost")
        )
        == expected
    )


def test_preserves_null_positions_in_unnormalized_records(spark):
    rows = make_archive_rows(
        [make_record(appid=None), make_record(appname=None), make_record(appname="")]
    )
    deduped_df = deduplicate_records(frame(spark, rows, SCHEMAS["ad_records"]))
    assert collect_sorted_tuples(deduped_df.select("record_id", *LOG_FIELDS)) == rows


def test_preserves_invalid_utf8_bytes(spark):
    # Synthetic invalid UTF-8 sequences, plus the U+FFFD character that decoders replace them with.
    app_names = [b"\xff", b"\xfe", b"\xed\xa0\x80", b"\xe8\xae", "\ufffd".encode()]
    records_df = make_archive_df(
        spark, [make_record(appname=name.hex()) for name in app_names] * 2
    )
    deduped_df = deduplicate_records(
        records_df.withColumn("appname", unhex("appname").cast("string"))
    )
    actual_df = deduped_df.select("record_id", col("appname").cast("binary"), "copies")
    assert collect_sorted_tuples(actual_df) == [
        (record_id, name, 2) for record_id, name in enumerate(app_names, 1)
    ]


def test_empty_archive_returns_no_rows(spark):
    assert collect_sorted_tuples(deduplicate_records(make_archive_df(spark, []))) == []
