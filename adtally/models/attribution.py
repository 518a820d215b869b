"""Multi-touch attribution by removal effects in a Markov chain (Anderl et al., IJRM 2016)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, floor, lit, xxhash64

from adtally.functions.times import DAY, period_number
from adtally.limits import rows_per_task
from adtally.operators.joins import lookup_join
from adtally.operators.markov import compute_visit_probabilities
from adtally.operators.records import filter_without_pushdown
from adtally.operators.sequences import BlockKeys, count_steps
from adtally.operators.totals import sum_if
from adtally.session import materialize

# The leading space prevents collisions with app categories, which are trimmed.
START = " start"
CLICK_STATE = " click"

_PATH_KEYS = ("uuid", "advertisersid")


def removal_effects(records: DataFrame) -> DataFrame:
    """Compute the removal effect and credited clicks for each app category.

    A path is the sequence of categories in which a device saw an advertiser up to its first click.
    The paths define a Markov chain. A category's removal effect is the share of clicks that would
    be lost without it: the share of random walks ending in a click that visit the category.
    """
    transitions = materialize(count_transitions(records))
    num_states, num_click_paths = transitions.agg(
        count_distinct("origin"), sum_if(col("target") == CLICK_STATE, "steps")
    ).first()
    # Exclude self-loops, since they do not affect the probability of reaching another state.
    transition_probability = col("steps") / F.sum("steps").over(
        Window.partitionBy("origin")
    )
    chain = (
        transitions.filter("origin IS DISTINCT FROM target")
        .select("origin", "target", transition_probability.alias("weight"))
        .filter("target IS NOT NULL")
    )
    visit_probs = compute_visit_probabilities(
        chain, START, CLICK_STATE, num_states
    ).toDF("apptype", "removal_effect")
    effects = materialize(
        transitions.filter(~col("origin").isin(START, CLICK_STATE))
        .groupBy(col("origin").alias("apptype"))
        .agg(F.sum("steps").alias("touches"))
        .join(visit_probs, "apptype", "left")
        .fillna(0, ["removal_effect"])
    )
    total_effect = effects.agg(F.sum("removal_effect")).first()[0]
    clicks_per_effect = num_click_paths / total_effect if total_effect else 0.0
    return effects.withColumn(
        "credited_clicks", col("removal_effect") * clicks_per_effect
    )


def count_transitions(records: DataFrame) -> DataFrame:
    """Count transitions from `origin` to `target`. A null target marks the end of a path."""
    touch_columns = [*_PATH_KEYS, "epoch", "record_id", "apptype"]
    valid_records = filter_without_pushdown(
        records, "isshow + isclick > 0 AND uuid != '' AND epoch IS NOT NULL"
    )
    events = materialize(valid_records.select(*touch_columns, "isclick"))
    clicks = events.filter("isclick = 1")
    first_clicks = materialize(
        clicks.groupBy(*_PATH_KEYS).agg(F.min("epoch").alias("clicked_at"))
    )
    impressions = lookup_join(events.filter("isclick = 0"), first_clicks, _PATH_KEYS)
    touches = impressions.filter("clicked_at IS NULL OR epoch <= clicked_at").select(
        touch_columns
    )
    terminal_events = first_clicks.select(
        *_PATH_KEYS, col("clicked_at") + 1, lit(0), lit(CLICK_STATE)
    )
    order_by = ["epoch", "record_id"]
    transitions = count_steps(
        touches.union(terminal_events),
        _PATH_KEYS,
        order_by,
        "apptype",
        _path_blocks(events),
    )
    # A click with no preceding impression does not count as a path.
    is_direct_click = (col("origin") == START) & col("target").eqNullSafe(CLICK_STATE)
    return transitions.fillna(START, ["origin"]).filter(~is_direct_click)


def _path_blocks(events: DataFrame) -> list[BlockKeys]:
    """Return block keys (bucket within a second, second, day) if any path is too long for a task."""
    max_rows = rows_per_task(events.sparkSession)
    path_lengths = events.groupBy(xxhash64(*_PATH_KEYS)).count()
    if path_lengths.filter(col("count") > max_rows).isEmpty():
        return []
    record_bucket = floor(col("record_id") / max_rows)
    return [["epoch", record_bucket], ["epoch"], [period_number(col("epoch"), DAY)]]
