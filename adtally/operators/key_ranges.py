"""Range predicates for data skipping: limit a scan of sorted keys to those near a batch's keys."""

from collections.abc import Sequence
from os.path import commonprefix

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

# Limits on the number of group ranges collected to the driver and of ranges in one predicate.
MAX_GROUPS = 50_000
MAX_RANGES = 64


def build_key_range_filter(
    df: DataFrame, key_col: str, group_cols: Sequence[Column | str]
) -> Column:
    """Build a Parquet pushdown predicate on the string column `key_col` that covers all of `df`.

    Each group contributes one key range. Adjacent ranges with the longest common prefixes are
    merged until at most `MAX_RANGES` remain. With more than `MAX_GROUPS` groups, the predicate is
    always true.
    """
    bounds = df.groupBy(*group_cols).agg(
        F.min(key_col).alias("_low"), F.max(key_col).alias("_high")
    )
    ranges = bounds.select("_low", "_high").take(MAX_GROUPS + 1)
    if not ranges or len(ranges) > MAX_GROUPS:
        return lit(bool(ranges))

    ranges.sort()
    gaps, max_high = [], ranges[0][1]
    for low, high in ranges:
        if low > max_high:
            gaps.append((max_high, low))
        max_high = max(max_high, high)
    widest_gaps = sorted(gaps, key=lambda gap: len(commonprefix(gap)))[: MAX_RANGES - 1]
    endpoints = [
        ranges[0][0],
        *(endpoint for gap in sorted(widest_gaps) for endpoint in gap),
        max_high,
    ]
    return _in_ranges(col(key_col), list(zip(endpoints[::2], endpoints[1::2])))


def _in_ranges(key: Column, ranges: list[tuple[str, str]]) -> Column:
    """Build the range predicate as a binary search tree to limit the comparisons per row."""
    if len(ranges) == 1:
        return (key >= ranges[0][0]) & (key <= ranges[0][1])
    lower = ranges[: len(ranges) // 2]
    upper = ranges[len(ranges) // 2 :]
    pivot = upper[0][0]
    return ((key < pivot) & _in_ranges(key, lower)) | (
        (key >= pivot) & _in_ranges(key, upper)
    )
