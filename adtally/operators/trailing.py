"""Rolling event counts per key over a trailing time window."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, last, lit, pmod, when

from adtally.functions.times import period_number
from adtally.operators.totals import sum_if


def add_rolling_counts(
    event_counts: DataFrame,
    keys: Sequence[str],
    window_seconds: int,
    latest: str | None = None,
) -> DataFrame:
    """Add `in_span`, the sum of `events` per key over the window `(epoch - window_seconds, epoch]`.

    `event_counts` must have at most one row per key and second. If `latest` names a column, its
    last non-null value within the window is added as `latest`.

    Time is bucketed into periods of `window_seconds`. A row is added to the count in its own period
    and expires at the same offset in the next. Each period is therefore computed independently from
    at most two periods of rows, regardless of key skew, using linear-time running sums.
    """
    is_expiry = col("_leaves")
    events = col("events")
    offset = col("_offset")
    deltas = event_counts.withColumn(
        "_leaves", explode(lit([False, True]))
    ).withColumns(
        {
            "_period": period_number(col("epoch"), window_seconds)
            + is_expiry.cast("int"),
            "_offset": pmod("epoch", window_seconds),
        }
    )
    period_window = Window.partitionBy(*keys, "_period").orderBy(
        offset, is_expiry.desc()
    )
    running_window = period_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    unbounded_window = period_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    initial_count = sum_if(is_expiry, events).over(unbounded_window)
    new_columns = {
        "in_span": initial_count
        + F.sum(when(is_expiry, -events).otherwise(events)).over(running_window)
    }
    if latest:
        value = col(latest)
        current_value = last(when(~is_expiry, value), ignorenulls=True).over(
            running_window
        )
        previous_value = last(when(is_expiry, value), ignorenulls=True).over(
            unbounded_window
        )
        expiry_offset = F.max(when(is_expiry & value.isNotNull(), offset)).over(
            unbounded_window
        )
        new_columns["latest"] = coalesce(
            current_value, when(offset < expiry_offset, previous_value)
        )
    return (
        deltas.withColumns(new_columns)
        .filter(~is_expiry)
        .drop("_leaves", "_period", "_offset")
    )
