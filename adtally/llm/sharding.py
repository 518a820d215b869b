"""Sharding by extendible hashing, using only built-in Spark functions.

A bucket holds the documents whose hashes share a prefix. It splits on the next bit only while it
exceeds the byte limit, so corpus growth never moves a document out of a shard that still fits.

A bucket's id is its prefix with a leading 1 bit: the root bucket is 1, and n splits into 2n and
2n + 1. The directory is a lookup table from fixed-length prefixes to buckets. Prefixes that still
exceed the limit are resolved by another directory page with longer prefixes.
"""

import math
from collections.abc import Iterable, Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lit,
    octet_length,
    row_number,
    sequence,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    xxhash64,
)

from adtally.llm.columns import text_or_empty, row_struct
from adtally.operators.joins import lookup_join
from adtally.session import materialize

SHARD_BYTES = 64 << 20
SHARD_COLUMNS = ["n_bytes", "shard", "depth", "shard_bytes", "oversized"]

_HASH_BITS = 62


def assign_shards(docs: DataFrame, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Add each row's text size (`n_bytes`), its `shard`, and the shard's `depth` and `shard_bytes`.

    The hash covers both id and text, so duplicate texts and null ids do not cause skew. Rows with
    the same id and text stay in one shard while they fit. Otherwise they are salted with a row
    number and rehashed, which moves them out of their bucket, so it may then need fewer splits.

    A shard exceeds `max_bytes` only if a single text does; that text gets its own shard, flagged
    `oversized`. A bucket exactly at the limit is not split. Null texts count as zero bytes. Input
    columns with the same names as the new ones are replaced, and empty input produces empty output.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    rows = docs.drop(*SHARD_COLUMNS).select(
        row_struct(),
        _shard_hash("doc_id", "text"),
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
    )
    sizes = materialize(rows.drop("row"))
    directory = list(_build_directory(sizes, max_bytes))
    is_oversized = (col("found.shard_bytes") > max_bytes).alias("oversized")
    oversized_rows = _join_directory_buckets(sizes, directory).filter(is_oversized)
    hot_hashes = materialize(oversized_rows.groupBy("hash").count().filter("count > 1"))
    if not hot_hashes.isEmpty():
        rows = _salt_duplicate_rows(rows, hot_hashes)
        directory = list(_build_directory(materialize(rows.drop("row")), max_bytes))
    return _join_directory_buckets(rows, directory).select(
        "row.*", "n_bytes", "found.*", is_oversized
    )


def repartition_by_shard(docs: DataFrame, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Assign shards and repartition so that each shard's rows are contiguous in one partition."""
    sharded = assign_shards(docs, max_bytes)
    return sharded.repartition("shard").sortWithinPartitions("shard", "doc_id")


def write_shards(docs: DataFrame, path: str, max_bytes: int = SHARD_BYTES) -> None:
    """Write one Parquet file per shard, partitioned as `shard=N` under the new directory `path`."""
    repartition_by_shard(docs, max_bytes).write.partitionBy("shard").parquet(path)


def _shard_hash(*columns: Column | str) -> Column:
    hashed = shiftrightunsigned(xxhash64(*columns), 64 - _HASH_BITS)
    return hashed.bitwiseOR(1 << _HASH_BITS).alias("hash")


def _hash_prefix(depth: int) -> Column:
    return shiftright("hash", _HASH_BITS - depth)


def _join_directory_buckets(
    rows: DataFrame, directory: Iterable[tuple[int, DataFrame]]
) -> DataFrame:
    """Add each row's bucket as `found`, from the first directory page matching its hash prefix."""
    rows = rows.withColumn("found", lit(None))
    for depth, page in directory:
        joined = lookup_join(
            rows.withColumn("prefix", _hash_prefix(depth)), page, ["prefix"]
        )
        rows = joined.withColumn("found", coalesce("found", "bucket")).drop("bucket")
    return rows


def _salt_duplicate_rows(rows: DataFrame, hot_hashes: DataFrame) -> DataFrame:
    """Rehash the rows matching `hot_hashes`, salted with a 1-based row number per hash.

    Rows are numbered in parallel per input partition, offset by the counts of earlier partitions.
    """
    joined = lookup_join(rows, hot_hashes, ["hash"])
    is_duplicate = col("count").isNotNull()
    duplicates = materialize(
        joined.filter(is_duplicate).withColumn("part", spark_partition_id())
    )
    running_count = F.sum("count").over(Window.partitionBy("hash").orderBy("part"))
    partition_counts = duplicates.groupBy("hash", "part").count()
    offsets = partition_counts.select(
        "hash", "part", (running_count - col("count")).alias("before")
    )
    local_row_number = row_number().over(
        Window.partitionBy("hash", "part").orderBy("n_bytes")
    )
    salted_hash = _shard_hash(
        "row.doc_id", "row.text", col("before") + local_row_number
    )
    salted = duplicates.join(offsets, ["hash", "part"]).select(
        "row", salted_hash, "n_bytes"
    )
    # Materialize because duplicates tie in the ordering, so a task retry could renumber them.
    return joined.filter(~is_duplicate).drop("count").unionByName(materialize(salted))


def _build_directory(
    sizes: DataFrame, max_bytes: int
) -> Iterator[tuple[int, DataFrame]]:
    """Yield the prefix length and lookup table (`prefix`, `bucket`) of each directory page.

    A single aggregation of bytes by prefix resolves all splits up to that length. The length is
    slightly more than the largest bucket should need, so a page has a few entries per shard.
    """
    is_resolved = (col("shard_bytes") <= max_bytes) | (col("low") == col("high"))
    largest_bucket_bytes = sizes.agg(F.sum("n_bytes")).first()[0] or 0
    depth, extra_bits = 0, 2
    while largest_bucket_bytes is not None:
        required_bits = math.ceil(math.log2(max(largest_bucket_bytes / max_bytes, 1)))
        start_depth = depth
        depth = min(depth + required_bits + extra_bits, _HASH_BITS)
        prefix_stats = materialize(
            sizes.groupBy(_hash_prefix(depth).alias("prefix")).agg(
                *_bucket_stats("n_bytes", "hash", "hash")
            )
        )
        ancestors = prefix_stats.withColumn(
            "depth", explode(sequence(lit(start_depth), lit(depth)))
        )
        ancestors = ancestors.withColumn(
            "shard", expr(f"shiftright(prefix, {depth} - depth)")
        )
        buckets = (
            ancestors.groupBy("shard")
            .agg(*_bucket_stats("shard_bytes", "low", "high"))
            .filter(is_resolved)
        )
        shallowest_bucket = F.min(struct("shard", "depth", "shard_bytes")).alias(
            "bucket"
        )
        candidates = ancestors.select("prefix", "shard", "depth").join(buckets, "shard")
        yield depth, materialize(candidates.groupBy("prefix").agg(shallowest_bucket))

        unresolved = prefix_stats.filter(~is_resolved).select("prefix", "shard_bytes")
        largest_bucket_bytes = unresolved.agg(F.max("shard_bytes")).first()[0]
        if largest_bucket_bytes is not None:
            joined = lookup_join(
                sizes.withColumn("prefix", _hash_prefix(depth)), unresolved, ["prefix"]
            )
            sizes = materialize(
                joined.filter("shard_bytes is not null").select("hash", "n_bytes")
            )
            extra_bits *= 2


def _bucket_stats(size_col: str, low_col: str, high_col: str) -> list[Column]:
    """Return aggregate expressions for a bucket's total bytes and its minimum and maximum hash."""
    return [
        F.sum(size_col).alias("shard_bytes"),
        F.min(low_col).alias("low"),
        F.max(high_col).alias("high"),
    ]
