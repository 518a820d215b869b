from collections import Counter

import pytest
from pyspark.sql.functions import octet_length, xxhash64, zeroifnull

from adtally.llm import queries
from adtally.llm.sharding import assign_shards, write_shards
from tests.llm.support import (
    to_multiset,
    documents,
    with_doc_ids,
    generate_prose,
    read_sample_rows,
    with_edge_case_rows,
)

MAX_SHARD_BYTES = 3000


def assign_reference_shards(rows, max_bytes, shard=1, depth=0):
    shard_bytes = sum(n_bytes for _, _, n_bytes in rows)
    if shard_bytes <= max_bytes or len({row_hash for _, row_hash, _ in rows}) == 1:
        return [
            (doc_id, n_bytes, shard, depth, shard_bytes, shard_bytes > max_bytes)
            for doc_id, _, n_bytes in rows
        ]
    child_buckets = (
        [row for row in rows if row[1] >> (63 - depth) & 1 == bit] for bit in (0, 1)
    )
    return [
        assignment
        for bit, bucket in enumerate(child_buckets)
        for assignment in assign_reference_shards(
            bucket, max_bytes, 2 * shard + bit, depth + 1
        )
    ]


def get_shard_assignments(docs_df, max_bytes):
    sharded_df = assign_shards(docs_df, max_bytes)
    return sharded_df.select(
        "doc_id", "n_bytes", "shard", "depth", "shard_bytes", "oversized"
    )


@pytest.fixture(scope="module")
def rows():
    return with_doc_ids(generate_prose(seed % 60, seed, "de") for seed in range(600))


def test_only_oversized_buckets_split(spark, rows, at_scale):
    duplicate_row = (701, generate_prose(100, 1))
    skewed_rows = [(700, generate_prose(50_000, 0)), *[duplicate_row] * 20]
    same_text_rows = with_doc_ids([generate_prose(100, 2)] * 200, 800)
    docs_df = documents(
        spark, with_edge_case_rows(rows + skewed_rows + same_text_rows), clashing=True
    )
    n_bytes = zeroifnull(octet_length("text"))
    other_docs_df = docs_df.filter("not doc_id <=> 701")
    hashed_rows = other_docs_df.select(
        "doc_id", xxhash64("doc_id", "text"), n_bytes
    ).collect()
    duplicates_df = documents(spark, [duplicate_row]).selectExpr(
        "*", "explode(sequence(1L, 20L)) AS number"
    )
    hashed_rows += duplicates_df.select(
        "doc_id", xxhash64("doc_id", "text", "number"), n_bytes
    ).collect()
    assignments = get_shard_assignments(docs_df, MAX_SHARD_BYTES).collect()
    assert to_multiset(assignments) == to_multiset(
        assign_reference_shards(hashed_rows, MAX_SHARD_BYTES)
    )
    assert {row.doc_id for row in assignments if row.oversized} == {700}


def test_hot_key_spreads_across_shards_regardless_of_partitioning(spark, rows):
    hot_key_rows = [(None, generate_prose(40, 3), f"copy {i}") for i in range(300)]
    docs_df = documents(spark, rows + hot_key_rows)
    assignments = assign_shards(docs_df, 8 * MAX_SHARD_BYTES).collect()
    assert to_multiset(
        row[: len(docs_df.columns)] for row in assignments
    ) == to_multiset(docs_df)
    bytes_by_shard = Counter()
    for row in assignments:
        bytes_by_shard[row.shard] += row.n_bytes
    assert all(
        row.shard_bytes == bytes_by_shard[row.shard] <= 8 * MAX_SHARD_BYTES
        for row in assignments
    )
    repartitioned_df = assign_shards(
        docs_df.repartition(7), 8 * MAX_SHARD_BYTES
    ).select("doc_id", "shard")
    assert to_multiset(repartitioned_df) == to_multiset(
        (row.doc_id, row.shard) for row in assignments
    )


def test_oversized_duplicates_get_separate_shards(spark):
    assignments = get_shard_assignments(
        documents(spark, [(1, "eleven byte")] * 3), 10
    ).collect()
    assert len({row.shard for row in assignments}) == 3
    assert all(row.oversized and row.shard_bytes == 11 for row in assignments)


def test_bucket_at_size_limit_is_not_split(spark):
    docs_df = documents(spark, with_doc_ids(["abcde", "fghij"]))
    assert {row.shard for row in get_shard_assignments(docs_df, 10).collect()} == {1}
    assert len({row.shard for row in get_shard_assignments(docs_df, 9).collect()}) == 2


def test_adding_documents_only_splits_existing_shards(spark, rows):
    before = get_shard_assignments(
        documents(spark, rows[:400]), MAX_SHARD_BYTES
    ).collect()
    after = {
        row.doc_id: row
        for row in get_shard_assignments(
            documents(spark, rows), MAX_SHARD_BYTES
        ).collect()
    }
    for old in before:
        assert (
            after[old.doc_id].shard >> (after[old.doc_id].depth - old.depth)
            == old.shard
        )


def test_each_shard_is_written_as_one_file(spark, rows, tmp_path):
    write_shards(documents(spark, rows), str(tmp_path / "shards"), 8 * MAX_SHARD_BYTES)
    shard_dirs = list(tmp_path.glob("shards/shard=*"))
    assert len(shard_dirs) > 2
    assert all(len(list(shard_dir.glob("*.parquet"))) == 1 for shard_dir in shard_dirs)
    assert to_multiset(
        spark.read.parquet(str(tmp_path / "shards")).select("doc_id", "text")
    ) == to_multiset(rows)


def test_empty_input_returns_no_shards(spark):
    assert assign_shards(documents(spark, [])).isEmpty()


def test_every_sample_document_gets_a_shard(spark, usual):
    sample_rows = read_sample_rows(usual, "documents", "doc_id", "text")
    sharded_df = queries.extendible_shards(spark, usual).select(
        "doc_id", "n_bytes", "oversized"
    )
    assert to_multiset(sharded_df) == to_multiset(
        (doc_id, len(text.encode()), False) for doc_id, text in sample_rows
    )
