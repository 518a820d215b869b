"""Click fraud scores for devices, IP addresses and apps."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    sqrt,
    try_divide,
)

from adtally.functions.times import MINUTE, period_number
from adtally.operators.joins import lookup_join
from adtally.operators.ranking import first_rows
from adtally.operators.records import filter_without_pushdown
from adtally.operators.totals import sum_columns
from adtally.rules import CLICK_MODE, SHOW_MODE
from adtally.session import materialize

ENTITIES = {"device": "uuid", "address": "ip", "app": "appid"}
# A click within this many seconds of the impression is too fast for a human to have read the ad.
FAST_CLICK_SECONDS = 2
# Minimum number of attempts from one IP address in a clock minute that counts as a burst.
BURST_ATTEMPTS = 4
# Weight of neighbouring entities' suspicion in an entity's final score.
NEIGHBOUR_WEIGHT = 0.5

_ENTITY_KEYS = ["entity_type", "entity"]
_COUNTERS = [
    "impressions",
    "attempts",
    "effective_clicks",
    "hasty",
    "in_flurry",
    "unshown",
]
# The normal quantile for 99% confidence.
_WILSON_Z_SCORE = 2.58


def fraud_scores(records: DataFrame) -> DataFrame:
    """Compute a fraud `score` from 0 to 1 for each device, IP address and app with a click attempt.

    Attempts count whether or not they were marked effective. Four signals measure, with 99%
    confidence, how far an entity exceeds the platform baseline in its click rate and in its share
    of attempts that are too fast, part of a burst, or missing an impression. Small samples therefore
    yield low suspicion. `company_signal` is the mean suspicion of the other entities involved in its
    attempts, which catches a low-volume device on a bot's IP address.
    """
    mode = col("mode")
    columns = ["record_id", "sessionid", *ENTITIES.values(), "mode", "isclick", "epoch"]
    events = materialize(
        filter_without_pushdown(records, mode.isin(SHOW_MODE, CLICK_MODE)).select(
            columns
        )
    )
    impressions = events.filter(mode == SHOW_MODE).withColumn("impressions", lit(1))
    attempts = materialize(
        _flag_attempts(events.filter(mode == CLICK_MODE), impressions)
    )
    event_counters = attempts.unionByName(impressions, allowMissingColumns=True).fillna(
        0, _COUNTERS
    )
    entity_scores = materialize(_score_entities(event_counters))
    score = 1 - (1 - col("suspicion")) * (1 - NEIGHBOUR_WEIGHT * col("company_signal"))
    scored = entity_scores.join(
        _compute_neighbour_suspicion(attempts, entity_scores), _ENTITY_KEYS
    ).withColumn("score", score)
    return scored.drop("suspicion")


def evaluate_thresholds(
    records: DataFrame, reviews: DataFrame, steps: int = 20
) -> DataFrame:
    """Evaluate blocking each entity type at or above a score `threshold` against reviewed clicks.

    Each click is labelled by its latest review, and is included only if that verdict is `robot` or
    `human`. For each of the `steps` thresholds starting at 0, the result has the number of clicks
    `blocked`, the number of `robots` among them, and the corresponding `precision` and `recall`.
    """
    latest_reviews = first_rows(
        reviews, ["record_id"], [desc("reviewed_at"), desc("review_id")]
    )
    verdicts = latest_reviews.filter("verdict IN ('robot', 'human')").select(
        "record_id", "verdict"
    )
    attempts = filter_without_pushdown(records, col("mode") == CLICK_MODE).join(
        verdicts, "record_id"
    )
    scores = materialize(fraud_scores(records).select(*_ENTITY_KEYS, "score"))
    is_blocked = col("score") >= col("threshold")
    is_robot = col("verdict") == "robot"
    true_positives = count_if(is_blocked & is_robot)
    return (
        lookup_join(_explode_entities(attempts, "verdict"), scores, _ENTITY_KEYS)
        .withColumn("threshold", explode(lit([step / steps for step in range(steps)])))
        .groupBy("entity_type", "threshold")
        .agg(
            count_if(is_blocked).alias("blocked"),
            true_positives.alias("robots"),
            try_divide(true_positives, count_if(is_blocked)).alias("precision"),
            try_divide(true_positives, count_if(is_robot)).alias("recall"),
        )
    )


def _flag_attempts(attempts: DataFrame, impressions: DataFrame) -> DataFrame:
    attempts = attempts.withColumn("minute", period_number(col("epoch"), MINUTE))
    first_impressions = materialize(
        impressions.filter("sessionid != ''")
        .groupBy("sessionid")
        .agg(F.min("epoch").alias("shown_at"), lit(True).alias("shown"))
        .join(attempts.select("sessionid").distinct(), "sessionid", "semi")
    )
    bursts = attempts.filter("ip != ''").groupBy("ip", "minute").count()
    bursts = bursts.filter(col("count") >= BURST_ATTEMPTS)
    flags = {
        "hasty": col("epoch") - col("shown_at") <= FAST_CLICK_SECONDS,
        "in_flurry": col("count").isNotNull(),
        "unshown": (col("sessionid") != "") & col("shown").isNull(),
    }
    return lookup_join(
        lookup_join(attempts, first_impressions, ["sessionid"]),
        bursts,
        ["ip", "minute"],
    ).select(
        "record_id",
        *ENTITIES.values(),
        lit(1).alias("attempts"),
        col("isclick").alias("effective_clicks"),
        *(flag.cast("int").alias(name) for name, flag in flags.items()),
    )


def _score_entities(event_counters: DataFrame) -> DataFrame:
    """Compute each entity's fraud signals and combine them into a `suspicion` score."""
    attempts = col("attempts")
    # Each signal is based on a rate, given as (suspicious count column, total count).
    rate_specs = {
        "rate_signal": ("attempts", attempts + col("impressions")),
        "haste_signal": ("hasty", attempts),
        "flurry_signal": ("in_flurry", attempts),
        "unshown_signal": ("unshown", attempts),
    }
    baselines = event_counters.agg(
        *(
            try_divide(F.sum(counter), F.sum(total)).alias(name)
            for name, (counter, total) in rate_specs.items()
        )
    ).first()
    signals = {
        name: _wilson_excess_rate(col(counter), total, baselines[name] or 0.0)
        for name, (counter, total) in rate_specs.items()
    }
    suspicion = (1 - math.prod(1 - col(name) for name in signals)).alias("suspicion")
    return (
        _explode_entities(event_counters, *_COUNTERS)
        .groupBy(_ENTITY_KEYS)
        .agg(*sum_columns(*_COUNTERS))
        .filter(attempts > 0)
        .withColumns(signals)
        .select(
            *_ENTITY_KEYS,
            "impressions",
            "attempts",
            "effective_clicks",
            *signals,
            suspicion,
        )
    )


def _wilson_excess_rate(count: Column, total: Column, baseline: float) -> Column:
    """Return the excess of a rate's Wilson lower bound over `baseline`, scaled to [0, 1]."""
    margin = _WILSON_Z_SCORE * sqrt(
        count * (1 - count / total) + _WILSON_Z_SCORE**2 / 4
    )
    lower_bound = (count + _WILSON_Z_SCORE**2 / 2 - margin) / (
        total + _WILSON_Z_SCORE**2
    )
    return greatest(try_divide(lower_bound - baseline, lit(1 - baseline)), lit(0.0))


def _compute_neighbour_suspicion(
    attempts: DataFrame, entity_scores: DataFrame
) -> DataFrame:
    """Compute the mean suspicion of the other entities involved in each entity's attempts."""
    suspicious_entities = entity_scores.filter("suspicion > 0").select(
        *_ENTITY_KEYS, "suspicion"
    )
    neighbour_total = F.sum("suspicion").over(Window.partitionBy("record_id")) - col(
        "suspicion"
    )
    return (
        lookup_join(
            _explode_entities(attempts, "record_id"), suspicious_entities, _ENTITY_KEYS
        )
        .fillna(0, ["suspicion"])
        .withColumn("others", neighbour_total / (len(ENTITIES) - 1))
        .groupBy(_ENTITY_KEYS)
        .agg(avg("others").alias("company_signal"))
    )


def _explode_entities(df: DataFrame, *columns: str) -> DataFrame:
    """Unpivot the device, IP address and app columns into one row per non-empty entity."""
    entity_columns = (
        col(field).alias(entity_type) for entity_type, field in ENTITIES.items()
    )
    unpivoted = df.select(*columns, *entity_columns).unpivot(
        columns, list(ENTITIES), *_ENTITY_KEYS
    )
    return unpivoted.filter("entity != ''")
