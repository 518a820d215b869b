"""Gap-based sessionization of events per key."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, when

from adtally.functions.times import period_number

SLOTS_PER_BLOCK = 8192


def sessionize_events(
    events: DataFrame,
    key: str,
    order_col: str,
    gap: int,
    slots_per_block: int = SLOTS_PER_BLOCK,
) -> DataFrame:
    """Add `run_start`, the first `order_col` value of each event's session.

    Events at most `gap` apart share a session. This always holds within a slot of width `gap`, so
    only slots are sorted, and only within blocks of slots. Sessions that cross a block boundary
    are merged using one summary row per block.
    """
    slotted_events = events.withColumn("slot", period_number(col(order_col), gap))
    block_window = Window.partitionBy(key, "block").orderBy("slot")
    gap_from_previous = col("opens") - lag("closes").over(block_window)
    slots = (
        slotted_events.groupBy(key, "slot")
        .agg(F.min(order_col).alias("opens"), F.max(order_col).alias("closes"))
        .withColumn("block", period_number(col("slot"), slots_per_block))
        .withColumn(
            "starts", when(gap_from_previous <= gap, None).otherwise(col("opens"))
        )
        .withColumn("local_start", F.max("starts").over(block_window))
    )
    session_starts = slots.join(
        _find_cross_block_sessions(slots, key, gap), [key, "local_start"], "left"
    ).select(key, "slot", coalesce("earlier_start", "local_start").alias("run_start"))
    return slotted_events.join(session_starts, [key, "slot"]).drop("slot")


def _find_cross_block_sessions(slots: DataFrame, key: str, gap: int) -> DataFrame:
    """Return the sessions that continue from the previous block, with their global start."""
    blocks = slots.groupBy(key, "block").agg(
        F.min("opens").alias("opens"),
        F.max("closes").alias("closes"),
        F.max("local_start").alias("last_start"),
    )
    key_window = Window.partitionBy(key).orderBy("block")
    continues_through_block = col("continues") & (col("last_start") == col("opens"))
    global_start = when(continues_through_block, None).otherwise(col("last_start"))
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        blocks.withColumn(
            "continues", col("opens") - lag("closes").over(key_window) <= gap
        )
        .withColumn("earlier_start", F.max(global_start).over(preceding_window))
        .filter("continues")
        .select(key, col("opens").alias("local_start"), "earlier_start")
    )
