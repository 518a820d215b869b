"""Exact medians of groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, log2, struct, zeroifnull

BINS_PER_DOUBLING = 1024


def exact_median(
    counts: DataFrame, keys: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Compute the `median` per key from distinct positive values and their counts.

    For an even total count, the median is the mean of the two middle values. Spark's built-in
    median collects a group's distinct values in one buffer. This instead counts them in narrow
    logarithmic bins and sorts only the bins that contain a middle value.
    """
    # Wrap the keys in a struct to make the join null-safe.
    binned = counts.select(
        struct(*keys).alias("key"),
        zeroifnull(floor(log2(value_col) * BINS_PER_DOUBLING)).alias("bin"),
        col(value_col).alias("value"),
        col(count_col).alias("rows"),
    )
    row_count = col("rows")
    count_below = col("below")
    total = col("total")
    contains_median = total.between(2 * count_below, 2 * (count_below + row_count))
    key_window = Window.partitionBy("key")
    median_bins = (
        binned.groupBy("key", "bin")
        .agg(F.sum(row_count).alias("rows"))
        .withColumn(
            "below", F.sum(row_count).over(key_window.orderBy("bin")) - row_count
        )
        .withColumn("total", F.sum(row_count).over(key_window))
        .filter(contains_median)
        .drop("rows")
    )
    bin_window = Window.partitionBy("key", "bin").orderBy("value")
    return (
        binned.join(median_bins, ["key", "bin"])
        .withColumn(
            "below", count_below + F.sum(row_count).over(bin_window) - row_count
        )
        .filter(contains_median)
        .groupBy("key")
        .agg((F.min("value") / 2 + F.max("value") / 2).alias("median"))
        .select("key.*", "median")
    )
