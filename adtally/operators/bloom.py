"""A blocked Bloom filter stored as a table, so it can be built and probed by joins at any scale.

Each key sets a few bits within one 64-bit word (Putze, Sanders and Singler, WEA 2007). With 24
bits per key, the false positive rate is about 0.1%.
"""

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

BITS_PER_KEY = 24
NUM_HASHES = 7

_WORD_BITS = 64


def build_filter(keys: DataFrame, key_col: str) -> DataFrame:
    """Build a Bloom filter on `key_col`: `bits` per `word`, and the total word count in `words`."""
    num_words = max(1, math.ceil(keys.count() * BITS_PER_KEY / _WORD_BITS))
    bloom_filter = (
        _locate(keys, key_col, num_words)
        .groupBy("word")
        .agg(bit_or("mask").alias("bits"))
    )
    return bloom_filter.sortWithinPartitions("word").withColumn(
        "words", lit(num_words).cast("bigint")
    )


def probe_filter(df: DataFrame, key_col: str, bloom_filter: DataFrame) -> DataFrame:
    """Add `maybe_present`, which is false only if the key is definitely not in the filter."""
    first_row = bloom_filter.select("words").first()
    hashed = _locate(df, key_col, first_row.words if first_row else 1)
    all_bits_set = col("bits").bitwiseAND(col("mask")).eqNullSafe(col("mask"))
    return hashed.join(bloom_filter, "word", "left").select(
        *df.columns, all_bits_set.alias("maybe_present")
    )


def _locate(df: DataFrame, key_col: str, num_words: int) -> DataFrame:
    """Add the key's `word` index and `mask`. Bit positions are six-bit slices of a second hash."""
    hashed = df.withColumns(
        {"word": pmod(xxhash64(key_col), num_words), "draw": xxhash64(lit(1), key_col)}
    )
    one = lit(1).cast("bigint")
    positions = [
        pmod(shiftright("draw", 6 * n), _WORD_BITS).cast("int")
        for n in range(NUM_HASHES)
    ]
    bits = [call_function("shiftleft", one, position) for position in positions]
    return hashed.withColumn(
        "mask", reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
    )
