"""Hourly impression forecasts per provider."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    explode,
    lit,
    pmod,
    sequence,
    timestamp_seconds,
    zeroifnull,
)

from adtally.functions.times import HOUR, HOURS_PER_DAY, period_number
from adtally.operators.records import filter_without_pushdown
from adtally.operators.totals import build_metric_aggregates, sum_columns
from adtally.session import materialize

DAYS_PER_WEEK = 7
HOURS_PER_WEEK = DAYS_PER_WEEK * HOURS_PER_DAY

# Fraction of the total history weight used to shrink each weekday towards the overall daily mean.
_POOLING_WEIGHT = 0.002


def weekly_forecast(records: DataFrame, cutoff: int, decay_days: int = 56) -> DataFrame:
    """Return forecast and actual impressions per provider for the 168 hours starting at `cutoff`.

    `cutoff` is in epoch seconds. Each forecast is the product of the provider's share of all
    impressions, the platform's baseline for that weekday, and the hour's share of daily volume.
    Seasonality is pooled across providers to suppress noise from small ones.

    All historical days contribute, with a weight that decays to a quarter after `decay_days`. Each
    day is also weighted by the square of its number of hours with impressions, so a sparse outlier
    date barely lowers the baseline.
    """
    hour, shows = col("hour"), col("shows")
    day = period_number(hour, HOURS_PER_DAY)
    calendar_columns = {
        "day": day,
        "weekday": pmod(day, DAYS_PER_WEEK),
        "clock": pmod(hour, HOURS_PER_DAY),
    }
    hourly_counts = materialize(
        filter_without_pushdown(
            records, "isshow = 1 AND epoch IS NOT NULL AND provider IS NOT NULL"
        )
        .groupBy("provider", period_number(col("epoch") - cutoff, HOUR).alias("hour"))
        .agg(*build_metric_aggregates("shows"))
    )
    recency_weight = (1 - col("day") / decay_days) ** -2
    history = (
        hourly_counts.filter(hour < 0)
        .withColumns(calendar_columns)
        .withColumn("recent", shows * recency_weight)
    )
    weight = col("weight")
    daily_totals = history.groupBy("day", "weekday").agg(
        *sum_columns("shows", "recent"),
        (recency_weight * count_distinct("clock") ** 2).alias("weight")
    )
    totals = daily_totals.agg(
        F.sum("recent"), F.sum(weight * shows), F.sum(weight)
    ).first()
    decayed_total, weighted_total, total_weight = (value or 1 for value in totals)

    level = (F.sum(weight * shows) + _POOLING_WEIGHT * weighted_total) / (
        F.sum(weight) + _POOLING_WEIGHT * total_weight
    )
    weekday_levels = daily_totals.groupBy("weekday").agg(level.alias("level"))
    hourly_shares = history.groupBy("clock").agg(
        (F.sum("recent") / decayed_total).alias("hour_share")
    )
    provider_shares = history.groupBy("provider").agg(
        (F.sum("recent") / decayed_total).alias("provider_share")
    )
    daily_baseline = coalesce("level", lit(weighted_total / total_weight))
    forecast = col("provider_share") * daily_baseline * col("hour_share")
    return (
        provider_shares.withColumn(
            "hour", explode(sequence(lit(0), lit(HOURS_PER_WEEK - 1)))
        )
        .withColumns(calendar_columns)
        .join(weekday_levels, "weekday", "left")
        .join(hourly_shares, "clock", "left")
        .join(hourly_counts, ["provider", "hour"], "left")
        .select(
            "provider",
            timestamp_seconds(hour.cast("bigint") * HOUR + cutoff).alias("hour_start"),
            zeroifnull(shows).alias("actual_shows"),
            zeroifnull(forecast).alias("forecast_shows"),
        )
    )
