"""Top-N rows per group and global row numbering."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from adtally.session import materialize

Order = Sequence[Column | str]


def top_rows(
    df: DataFrame, keys: Sequence[Column | str], order: Order, limit: int
) -> DataFrame:
    """Return the first `limit` rows per key in `order`, numbered from 1 in `place`.

    Spark applies the limit within each input partition before the shuffle, so a hot key contributes
    at most `limit` rows per partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).filter(col("place") <= limit)


def first_rows(df: DataFrame, keys: Sequence[Column | str], order: Order) -> DataFrame:
    """Return the first row per key in `order`."""
    return top_rows(df, keys, order, 1).drop("place")


def with_global_row_number(df: DataFrame, order: Order) -> DataFrame:
    """Add `place`, a 1-based global row number in `order`.

    Each range partition is numbered independently, then offset by the row count of earlier ones.
    """
    # Range boundaries come from a sample, so materialize the partitions before counting them.
    partitioned = df.repartitionByRange(*order).withColumn(
        "_range", spark_partition_id()
    )
    partitioned = materialize(partitioned)
    sizes = dict(partitioned.groupBy("_range").count().collect())
    counts = (
        sizes.get(partition_id, 0) for partition_id in range(max(sizes, default=0))
    )
    offset = lit(list(accumulate(counts, initial=0))).cast("array<bigint>")[
        col("_range")
    ]
    local_row_number = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return partitioned.withColumn("place", offset + local_row_number).drop("_range")
