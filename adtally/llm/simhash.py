"""Near-duplicate grouping with SimHash and meet-in-the-middle ball hashing.

Two fingerprints within Hamming distance r share a variant halfway between them. Each distinct
fingerprint therefore emits its Hamming ball of half the radius, and the variants are used as the
join key. There are no hot keys: the number of distinct fingerprints per variant is bounded by the
ball size, no matter how many documents are similar.
"""

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    coalesce,
    col,
    greatest,
    least,
    lit,
    posexplode,
    split,
    struct,
)

from adtally.llm.batches import values
from adtally.llm.columns import row_key, text_or_empty, row_struct
from adtally.operators.components import connected_components
from adtally.operators.joins import lookup_join
from adtally.session import materialize

_BITS = 64
_SEED = 42
# Target number of variants in each task's hash table.
_HUBS_PER_TASK = 2_000_000


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the signed 64-bit SimHash: the bits set in over half of the shingles' XXH64 hashes."""
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    digests = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED))
    hashes = np.fromiter(digests, np.uint64)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, _BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id`, the smallest id in the connected component.

    ASCII letters are lower-cased, and a text shorter than a shingle is treated as one shingle.
    Fingerprints are linked if their Hamming distance is at most `radius`. Null and blank texts have
    fingerprint 0 and are linked like any other. The output has one row per input row, including
    duplicates. `component_id` is null only if every id in the group is null.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    groups = _group_fingerprints(fingerprints, radius, col("doc_id"))
    return lookup_join(fingerprints, groups, ["fingerprint"]).select(
        "doc_id", "fingerprint", col("least").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Keep the row with the smallest id in each group, dropping its exact duplicates as well."""
    fingerprints = _compute_fingerprints(docs, shingle_words)
    row_counts = fingerprints.groupBy("fingerprint", "doc_id", "key").count()
    sort_key = struct(col("doc_id").isNull(), "doc_id", "key", "count")
    groups = _group_fingerprints(row_counts, radius, sort_key)
    canonical_keys = materialize(groups.select("least.key", "least.count").distinct())
    joined = lookup_join(
        docs.select(row_struct(), row_key().alias("key")), canonical_keys, ["key"]
    )
    deduplicated = joined.filter("count = 1")
    if not canonical_keys.filter("count > 1").isEmpty():
        deduplicated = deduplicated.unionByName(
            joined.filter("count > 1").dropDuplicates(["key"])
        )
    return deduplicated.select("row.*")


def find_near_duplicate_pairs(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Return verified pairs (`a`, `b`) that connect all distinct fingerprints within `radius` bits.

    An odd radius 2h + 1 has no midpoint. However, of two fingerprints at that distance, one has at
    least h + 1 of the differing bits set, and clearing h + 1 of them gives a variant in the other's
    ball. It is therefore enough to add the variants that clear h + 1 bits: about 500 rather than
    2,016 at radius 3.

    All fingerprints that share a variant are within the radius of any fingerprint whose ball
    contains it. They are therefore paired only with the smallest such fingerprint (the hub), rather
    than with each other.
    """
    half_radius = radius // 2
    ball_masks = [
        mask
        for n_bits in range(half_radius + 1)
        for mask in _generate_bit_masks(n_bits)
    ]
    boundary_masks = _generate_bit_masks(half_radius + 1) if radius % 2 else []
    shuffle_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    n_partitions = max(
        shuffle_partitions, fingerprints.count() * len(ball_masks) // _HUBS_PER_TASK
    )
    repartitioned = fingerprints.select("fingerprint").repartition(
        n_partitions, "fingerprint"
    )
    simhash = col("fingerprint")
    mask = col("mask")

    def generate_variants(masks: list[int]) -> DataFrame:
        mask_array = split(lit(",".join(map(str, masks))), ",").cast("array<long>")
        # Shuffle the fingerprint and mask index instead of the variant to reduce shuffle size.
        variant = simhash.bitwiseXOR(mask_array[col("number")])
        return (
            repartitioned.select(
                simhash, posexplode(mask_array).alias("number", "mask")
            )
            .filter(
                (bit_count(mask) <= half_radius) | (simhash.bitwiseAND(mask) == mask)
            )
            .select(simhash, "number")
            .repartition(n_partitions, variant)
            .select(variant.alias("variant"), simhash)
        )

    hubs = (
        generate_variants(ball_masks)
        .groupBy("variant")
        .agg(F.min(simhash))
        .toDF("meeting", "hub")
    )
    distance = bit_count(simhash.bitwiseXOR(col("hub")))
    # Boundary variants can skip the pairs that the half-radius balls already find.
    is_needed = (bit_count(simhash.bitwiseXOR(col("variant"))) <= half_radius) | (
        distance == radius
    )
    join_condition = (
        (col("variant") == col("meeting")) & distance.between(1, radius) & is_needed
    )
    pairs = generate_variants(ball_masks + boundary_masks).join(
        hubs.hint("shuffle_hash"), join_condition
    )
    return (
        pairs.select(least(simhash, "hub"), greatest(simhash, "hub"))
        .toDF("a", "b")
        .distinct()
    )


def _generate_bit_masks(n_bits: int) -> list[int]:
    """Return all signed 64-bit integers with exactly `n_bits` bits set."""
    bits = [1 << bit for bit in range(_BITS - 1)] + [-(1 << (_BITS - 1))]
    return [sum(combination) for combination in combinations(bits, n_bits)]


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    @arrow_udf("long")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text, shingle_words) for text in values(texts)], pa.int64()
        )

    simhash = fingerprint_udf(text_or_empty().cast("binary")).alias("fingerprint")
    return materialize(docs.select("doc_id", row_key().alias("key"), simhash))


def _group_fingerprints(rows: DataFrame, radius: int, sort_key: Column) -> DataFrame:
    """Return each `fingerprint` with the minimum `sort_key` in its group as `least`."""
    fingerprints = materialize(
        rows.groupBy("fingerprint").agg(F.min(sort_key).alias("own"))
    )
    components = connected_components(
        find_near_duplicate_pairs(fingerprints, radius)
    ).toDF("fingerprint", "component")
    members = materialize(components.join(fingerprints, "fingerprint"))
    component_mins = members.groupBy("component").agg(F.min("own").alias("led"))
    members_with_min = lookup_join(members.drop("own"), component_mins, ["component"])
    labelled = fingerprints.join(members_with_min, "fingerprint", "left")
    return materialize(
        labelled.select("fingerprint", coalesce("led", "own").alias("least"))
    )
