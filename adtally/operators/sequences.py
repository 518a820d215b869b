"""Transition counts between consecutive values in ordered sequences of any length."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lag,
    last,
    lit,
    struct,
    when,
)

BlockKeys = Sequence[Column | str]


def count_steps(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    value_col: str,
    blocks: Sequence[BlockKeys] = (),
) -> DataFrame:
    """Count transitions from `origin` to `target`, consecutive strings within a key, as `steps`.

    A null origin marks the start of a sequence and a null target its end; values must not be null.

    Without `blocks`, each sequence is sorted in a single task. For long sequences, pass expressions
    that partition `order_cols` into contiguous blocks, finest first. Each level emits the
    transitions within its blocks and passes only their first and last values to the next level.
    """
    segments = df.select(
        *keys, *order_cols, col(value_col).alias("head"), col(value_col).alias("tail")
    )
    transition = struct("origin", col("head").alias("target"))
    transition_dfs = []
    for block_keys in blocks:
        linked_segments = _link_segments(segments, [*keys, *block_keys], order_cols)
        transition_dfs.append(
            linked_segments.filter("origin IS NOT NULL").select(
                inline(array(transition))
            )
        )
        segments = linked_segments.filter("origin IS NULL").drop("origin")

    # The first segment of a sequence also emits the end-of-sequence transition.
    end_transition = struct(
        col("tail").alias("origin"), lit(None).cast("string").alias("target")
    )
    top_level_transitions = when(
        col("origin").isNull(), array(transition, end_transition)
    ).otherwise(array(transition))
    transition_dfs.append(
        _link_segments(segments, keys, order_cols).select(inline(top_level_transitions))
    )
    all_transitions = reduce(DataFrame.union, transition_dfs)
    return all_transitions.groupBy("origin", "target").agg(count("*").alias("steps"))


def _link_segments(
    segments: DataFrame, block_keys: BlockKeys, order_cols: Sequence[str]
) -> DataFrame:
    """Set `origin` to the previous segment's `tail`, and `tail` to the last value of the block."""
    block_window = Window.partitionBy(*block_keys).orderBy(*order_cols)
    unbounded_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return segments.withColumns(
        {
            "origin": lag("tail").over(block_window),
            "tail": last("tail").over(unbounded_window),
        }
    )
