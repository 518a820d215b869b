"""Campaign metrics computed from the stored report documents."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    datediff,
    desc,
    explode,
    lag,
    lit,
    lpad,
    map_from_entries,
    sequence,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    unix_date,
    var_pop,
    when,
    zeroifnull,
)

from adtally.functions.times import HOURS_PER_DAY, report_day, report_hour
from adtally.operators.ranking import top_rows
from adtally.operators.records import filter_without_pushdown
from adtally.operators.totals import METRIC_COLUMNS, roll_up, sum_columns
from adtally.schema import AD_KEYS, ORDER_KEYS

AD_GRAINS = {
    "advertisersid": "advertiser",
    "adorderid": "order",
    "adcreativeid": "creative",
}


def rollup(documents: DataFrame) -> DataFrame:
    """Compute totals, rates and unit prices at creative, order, advertiser and platform level."""
    ad_totals = documents.groupBy(*AD_KEYS).agg(*_sum_metrics(*METRIC_COLUMNS))
    return roll_up(ad_totals, AD_GRAINS, *sum_columns(*METRIC_COLUMNS)).withColumns(
        {
            "click_rate": try_divide("clicks", "shows"),
            "win_rate": try_divide("wins", "bids"),
            "payment_per_mille": try_divide(1000 * col("payment"), "shows"),
            "payment_per_click": try_divide("payment", "clicks"),
        }
    )


def rank_top_creatives(documents: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each advertiser's daily top creatives by clicks; ties go to fewer impressions."""
    day_keys = ["advertisersid", "reqdate"]
    creative_keys = ["adorderid", "adcreativeid"]
    metrics = ["shows", "clicks", "payment"]
    daily_totals = (
        _filter_valid_hours(documents)
        .groupBy(*day_keys, *creative_keys)
        .agg(*_sum_metrics(*metrics))
        .filter("shows != 0")
    )
    top_creatives = top_rows(
        daily_totals, day_keys, [desc("clicks"), "shows", *creative_keys], top_n
    )
    click_rate = col("clicks") / col("shows")
    return top_creatives.select(
        *day_keys, "place", *creative_keys, *metrics, click_rate.alias("click_rate")
    )


def compute_spend_pacing(documents: DataFrame) -> DataFrame:
    """Compute each order's payment for all 24 hours of its active days, with running totals."""
    order_day_keys = [*ORDER_KEYS, "reqdate", "day"]
    # Repartition the hourly aggregates by order so that later steps need no further shuffle.
    hourly_spend = (
        _filter_valid_hours(documents)
        .groupBy(*order_day_keys, "hour")
        .agg(*_sum_metrics("payment"))
        .repartition(*ORDER_KEYS)
        .groupBy(order_day_keys)
        .agg(map_from_entries(collect_list(struct("hour", "payment"))).alias("by_hour"))
        .withColumn("hour", explode(sequence(lit(0), lit(HOURS_PER_DAY - 1))))
        .withColumn("payment", zeroifnull(try_element_at("by_hour", "hour")))
    )
    day_window = Window.partitionBy(*ORDER_KEYS, "day").orderBy("hour")
    order_window = Window.partitionBy(*ORDER_KEYS).orderBy("day", "hour")
    previous_day_active = (
        datediff("day", lag("day", HOURS_PER_DAY).over(order_window)) == 1
    )
    previous_day_to_date = when(
        previous_day_active, lag("day_to_date", HOURS_PER_DAY).over(order_window)
    )
    return hourly_spend.withColumn(
        "day_to_date", F.sum("payment").over(day_window)
    ).select(
        *ORDER_KEYS,
        "reqdate",
        lpad(col("hour").cast("string"), 2, "0").alias("reqhour"),
        "payment",
        "day_to_date",
        F.sum("payment").over(order_window).alias("lifetime"),
        previous_day_to_date.alias("previous_day_to_date"),
    )


def detect_show_anomalies(
    documents: DataFrame, baseline_hours: int = HOURS_PER_DAY
) -> DataFrame:
    """Compute z-scores of each advertiser's hourly impressions against a trailing baseline.

    Inactive hours in the baseline count as 0.
    """
    keys = ["advertisersid", "reqdate", "reqhour"]
    epoch_hour = unix_date("day") * HOURS_PER_DAY + col("hour")
    baseline_window = Window.partitionBy("advertisersid").orderBy("clock")
    baseline_window = baseline_window.rangeBetween(-baseline_hours, -1)
    hourly_stats = (
        _filter_valid_hours(documents)
        .groupBy(*keys, epoch_hour.alias("clock"))
        .agg(*_sum_metrics("shows"))
        .withColumns(
            {
                "active_hours": count("*").over(baseline_window).cast("int"),
                "active_mean": avg("shows").over(baseline_window),
                "active_variance": var_pop("shows").over(baseline_window),
            }
        )
        .fillna(0, ["active_mean", "active_variance"])
    )
    # Including inactive hours this way keeps the variance exactly 0 when all hours are equal.
    active_share = col("active_hours") / baseline_hours
    active_mean = col("active_mean")
    mean = active_share * active_mean
    stddev = sqrt(
        active_share * col("active_variance")
        + active_share * (1 - active_share) * active_mean**2
    )
    return hourly_stats.select(
        *keys,
        "shows",
        "active_hours",
        mean.alias("baseline_mean"),
        stddev.alias("baseline_sd"),
        try_divide(col("shows") - mean, stddev).alias("zscore"),
    )


def _sum_metrics(*names: str) -> list[Column]:
    return [F.sum(f"{METRIC_COLUMNS[name]}sum").alias(name) for name in names]


def _filter_valid_hours(documents: DataFrame) -> DataFrame:
    """Add parsed `day` and `hour` columns and keep the documents where both are valid."""
    parsed_columns = {
        "day": report_day(col("reqdate")),
        "hour": report_hour(col("reqhour")),
    }
    return filter_without_pushdown(
        documents.withColumns(parsed_columns), "day IS NOT NULL AND hour IS NOT NULL"
    )
