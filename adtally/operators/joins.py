"""Joins for large tables with skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    to_json,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType

from adtally.limits import broadcast_bytes, rows_per_task
from adtally.session import materialize

# Maximum number of hot keys to salt. No key beyond these can account for over 0.01% of the rows.
_MAX_SALTED_KEYS = 10_000
# Approximate sample size per task's worth of rows, used to estimate key frequencies.
_SAMPLED_PER_TASK = 1000
# Hash table overhead per row and per value, excluding string contents.
_ROW_BYTES = 32
_VALUE_BYTES = 8


def fits_broadcast(df: DataFrame) -> bool:
    """Measure `df` and return whether it is small enough to broadcast."""
    row_size = lit(_ROW_BYTES + _VALUE_BYTES * len(df.columns))
    for field in df.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            row_size += zeroifnull(octet_length(field.name))
        elif not isinstance(field.dataType, AtomicType):
            row_size += zeroifnull(octet_length(to_json(field.name)))
    return (df.agg(F.sum(row_size)).first()[0] or 0) <= broadcast_bytes(df.sparkSession)


def lookup_join(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str], *conditions: Column
) -> DataFrame:
    """Left-join `dimension` to `facts` on equal `keys` and any additional `conditions`.

    The dimension is broadcast if it is small enough. Otherwise both sides are shuffled, and the
    fact rows of each hot key are salted across as many tasks as needed. The size check evaluates
    the dimension an extra time, so materialize it first if it is expensive to compute.
    """
    if fits_broadcast(dimension):
        dimension = broadcast(dimension)
    else:
        facts, dimension = _salt_hot_keys(facts, dimension, keys)
        keys = [*keys, "_salt"]
    key_aliases = {key: f"_dimension_{key}" for key in keys}
    key_conditions = [
        col(fact_key) == col(dim_key) for fact_key, dim_key in key_aliases.items()
    ]
    joined = facts.join(
        dimension.withColumnsRenamed(key_aliases),
        [*key_conditions, *conditions],
        "left",
    )
    return joined.drop("_salt", *key_aliases.values())


def prefilter_by_keys(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop rows whose `keys` are not in `lookup` to reduce the size of a later shuffle.

    Returns `df` unchanged if the lookup keys are too large to broadcast. Only their hashes are
    broadcast, so a collision may let an unmatched row through. Matching is null-safe.
    """
    key_hash = xxhash64(*(col(key).cast(df.schema[key].dataType) for key in keys))
    hashes = lookup.select(key_hash.alias("_wanted"))
    if not fits_broadcast(hashes):
        return df
    return df.join(broadcast(hashes), key_hash == col("_wanted"), "semi")


def _salt_hot_keys(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Add `_salt` to both sides. Only the dimension rows of hot keys are replicated."""
    task_rows = rows_per_task(facts.sparkSession)
    fraction = min(1.0, _SAMPLED_PER_TASK / task_rows)
    key_hash = xxhash64(*keys).alias("_hash")
    hot_keys = materialize(
        facts.select(key_hash)
        .sample(fraction, seed=0)
        .groupBy("_hash")
        .agg(ceil(count("*") / (fraction * task_rows)).alias("_salts"))
        .filter("_salts > 1")
        .orderBy(desc("_salts"))
        .limit(_MAX_SALTED_KEYS)
    )
    num_salts = coalesce("_salts", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.select("*", key_hash).join(broadcast(hot_keys), "_hash", "left")
        return joined.select(*df.columns, salt.alias("_salt"))

    # The partition id spreads identical rows across salts and is stable across task retries.
    atomic_cols = [
        field.name for field in facts.schema if isinstance(field.dataType, AtomicType)
    ]
    fact_salt = pmod(xxhash64(spark_partition_id(), *atomic_cols), num_salts)
    dimension_salts = explode(sequence(lit(0), num_salts - 1))
    return add_salt(facts, fact_salt), add_salt(dimension, dimension_salts).hint(
        "merge"
    )
