"""Aggregation helpers shared across reports."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bool_or,
    col,
    count,
    grouping_id,
    lit,
    min_by,
    struct,
    when,
)
from pyspark.sql.types import NumericType

# Maps each report metric name to the record column that it sums.
METRIC_COLUMNS = {
    "shows": "isshow",
    "clicks": "isclick",
    "bids": "istakebid",
    "wins": "issuccessbid",
    "payment": "payment",
    "cost": "cost",
}


def build_metric_aggregates(*names: str) -> list[Column]:
    """Build a sum for each named metric in `METRIC_COLUMNS`, or a row count for `records`."""
    return [
        (count("*") if name == "records" else F.sum(METRIC_COLUMNS[name])).alias(name)
        for name in names
    ]


def sum_columns(*names: str) -> list[Column]:
    """Build a sum for each column, aliased to the column's name."""
    return [F.sum(name).alias(name) for name in names]


def sum_if(condition: Column, amount: Column | str) -> Column:
    """Sum `amount` over the rows matching `condition`, returning 0 if none match."""
    amount = col(amount) if isinstance(amount, str) else amount
    return F.sum(when(condition, amount).otherwise(0))


def most_frequent(value: Column, count_col: str) -> Column:
    """Return the non-null value with the highest `count_col`, breaking ties by smallest value."""
    return min_by(value, when(value.isNotNull(), struct(-col(count_col), value)))


def roll_up(
    aggregated_df: DataFrame, grains: Mapping[str, str], *aggregates: Column
) -> DataFrame:
    """Compute hierarchical subtotals, labeling each row's level in `grain`.

    `grains` maps each column of the hierarchy, coarsest first, to the name of its level.
    Pre-aggregate the input by all of them, since a rollup replicates its input once per level.
    """
    levels = lit([*reversed(grains.values()), "total"])
    grain = levels[bit_count(grouping_id())].alias("grain")
    rollup_df = _aggregate_subtotals(
        _append_zero_row(aggregated_df).rollup(*grains), len(grains), *aggregates, grain
    )
    return rollup_df.select("grain", *rollup_df.columns[:-1])


def cube(
    aggregated_df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Compute subtotals for every subset of `keys` from input pre-aggregated by all of them."""
    return _aggregate_subtotals(
        _append_zero_row(aggregated_df).cube(*keys), len(keys), *aggregates
    )


def _append_zero_row(df: DataFrame) -> DataFrame:
    """Append a row of zeros to guarantee a grand total, which Spark omits for empty input."""
    numeric_fields = (
        field for field in df.schema if isinstance(field.dataType, NumericType)
    )
    zeros = (lit(0).cast(field.dataType).alias(field.name) for field in numeric_fields)
    zero_row = df.sparkSession.range(0, 1, numPartitions=1).select(*zeros)
    return df.withColumn("_real", lit(True)).unionByName(
        zero_row, allowMissingColumns=True
    )


def _aggregate_subtotals(
    groups: GroupedData, n_keys: int, *aggregates: Column
) -> DataFrame:
    keep_group = bool_or("_real") | (bit_count(grouping_id()) == n_keys)
    return (
        groups.agg(*aggregates, keep_group.alias("_wanted"))
        .filter("_wanted")
        .drop("_wanted")
    )
