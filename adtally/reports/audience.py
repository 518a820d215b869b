"""Exact audience and reach metrics. A user is identified by a non-empty uuid."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    desc,
    expr,
    greatest,
    least,
    lit,
    nullifzero,
    row_number,
    sort_array,
    sqrt,
    struct,
    timestamp_seconds,
    try_divide,
    when,
)

from adtally.functions.keys import audience_id, audience_key
from adtally.functions.times import DAY
from adtally.operators.overlap import count_shared_members
from adtally.operators.ranking import top_rows
from adtally.operators.records import filter_without_pushdown
from adtally.operators.totals import build_metric_aggregates, sum_if, sum_columns
from adtally.operators.trailing import add_rolling_counts
from adtally.schema import AD_KEYS, GROUP_KEYS, ORDER_KEYS

USER_SHOW_FILTER = "isshow = 1 AND uuid != ''"
TIMED_USER_SHOW_FILTER = "isshow = 1 AND uuid != '' AND epoch IS NOT NULL"


def find_key_collisions(records: DataFrame) -> DataFrame:
    """Find (ad, uuid) pairs whose ids concatenate to the same audience key.

    `is_first` marks the pair with the earliest record; the others never count as new audience.
    """
    identities = (
        records.groupBy(*AD_KEYS, "uuid")
        .agg(
            *build_metric_aggregates("records"),
            F.min("record_id").alias("first_record"),
        )
        .withColumn("row_key", audience_key("show", audience_id()))
    )
    key_window = Window.partitionBy("row_key")
    return identities.select(
        *AD_KEYS,
        "uuid",
        "row_key",
        count("*").over(key_window).alias("sharers"),
        "records",
        (col("first_record") == F.min("first_record").over(key_window)).alias(
            "is_first"
        ),
    ).filter("sharers > 1")


def count_unique_audience(records: DataFrame) -> DataFrame:
    """Count the distinct users contributing to the report's two audience sums, per ad and hour."""
    shows = col("shows")
    clicks = col("clicks")
    has_uuid = col("uuid") != ""
    return (
        filter_without_pushdown(
            records, "independentaudience + independentaudienceclickaudience > 0"
        )
        .groupBy(*GROUP_KEYS, "uuid")
        .agg(
            F.sum("independentaudience").alias("shows"),
            F.sum("independentaudienceclickaudience").alias("clicks"),
        )
        .groupBy(*GROUP_KEYS)
        .agg(
            F.sum(shows).alias("independentaudiencesum"),
            F.sum(clicks).alias("independentaudienceclickaudiencesum"),
            count_if(has_uuid & (shows > 0)).alias("shown_users"),
            count_if(has_uuid & (clicks > 0)).alias("clicking_users"),
            sum_if(~has_uuid, shows + clicks).alias("anonymous_records"),
        )
    )


def compute_daily_reach(records: DataFrame) -> DataFrame:
    """Compute reach, new and returning users, and cumulative reach per order and day."""
    is_new = col("day") == F.min("day").over(Window.partitionBy("uuid", *ORDER_KEYS))
    cumulative_window = Window.partitionBy(*ORDER_KEYS).orderBy("day")
    return (
        filter_without_pushdown(records, TIMED_USER_SHOW_FILTER)
        .groupBy(*ORDER_KEYS, "uuid", "day")
        .agg(*build_metric_aggregates("shows"))
        .withColumn("is_new", is_new)
        .groupBy(*ORDER_KEYS, "day")
        .agg(
            *sum_columns("shows"),
            count("*").alias("reach"),
            count_if("is_new").alias("new_users"),
            count_if(~col("is_new")).alias("returning_users"),
        )
        .withColumn("cumulative_reach", F.sum("new_users").over(cumulative_window))
    )


def compute_frequency_distribution(records: DataFrame) -> DataFrame:
    """Count users and clicking users at each impression frequency, per order."""
    distribution = (
        filter_without_pushdown(records, "isshow + isclick > 0 AND uuid != ''")
        .groupBy(*ORDER_KEYS, "uuid")
        .agg(F.sum("isshow").alias("frequency"), F.max("isclick").alias("clicked"))
        .filter("frequency > 0")
        .groupBy(*ORDER_KEYS, "frequency")
        .agg(count("*").alias("user_count"), F.sum("clicked").alias("clicking_users"))
    )
    order_window = Window.partitionBy(*ORDER_KEYS)
    users = col("user_count")
    return distribution.withColumns(
        {
            "users_at_least": F.sum(users).over(
                order_window.orderBy(desc("frequency"))
            ),
            "user_share": users / F.sum(users).over(order_window),
        }
    )


def count_shows_over_cap(
    records: DataFrame, cap: int = 3, window_seconds: int = DAY
) -> DataFrame:
    """Count each order's impressions over a per-user frequency `cap` in any `window_seconds`."""
    user_order_keys = ["uuid", *ORDER_KEYS]
    shows = filter_without_pushdown(records, TIMED_USER_SHOW_FILTER)
    counts_per_second = shows.groupBy(*user_order_keys, "epoch").agg(
        count("*").alias("events")
    )
    # Impressions in the same second have consecutive rolling counts, ending at `in_span`.
    excess = least("events", greatest(col("in_span") - cap, lit(0)))
    return (
        add_rolling_counts(counts_per_second, user_order_keys, window_seconds)
        .groupBy(*ORDER_KEYS, when(excess > 0, col("uuid")).alias("excess_user"))
        .agg(
            F.sum("events").alias("shows"),
            F.sum(excess).alias("excess_shows"),
            F.max("in_span").alias("max_load"),
        )
        .groupBy(*ORDER_KEYS)
        .agg(
            *sum_columns("shows", "excess_shows"),
            count("excess_user").alias("excess_users"),
            F.max("max_load").alias("max_load"),
        )
    )


def compute_creative_fatigue(records: DataFrame) -> DataFrame:
    """Compute each ad's click rate by a user's exposure day (first, second and so on)."""
    exposure_window = Window.partitionBy("uuid", *AD_KEYS).orderBy("day")
    return (
        filter_without_pushdown(
            records, "isshow + isclick > 0 AND uuid != '' AND epoch IS NOT NULL"
        )
        .groupBy(*AD_KEYS, "uuid", "day")
        .agg(*build_metric_aggregates("shows", "clicks"))
        .filter("shows > 0")
        .withColumn("day_seen", row_number().over(exposure_window))
        .groupBy(*AD_KEYS, "day_seen")
        .agg(count("*").alias("user_count"), *sum_columns("shows", "clicks"))
        .withColumn("click_rate", col("clicks") / col("shows"))
    )


def compare_creatives(records: DataFrame, critical_z: float = 2.58) -> DataFrame:
    """Compare each ad's share of viewers who clicked with that of its order's other creatives.

    Uses a two-proportion z-test, at the 1% significance level by default. It counts users rather
    than clicks so that a single bot cannot determine the result.
    """
    users = col("user_count")
    clickers = col("clicking_users")
    total_users = F.sum(users).over(Window.partitionBy(*ORDER_KEYS))
    total_clickers = F.sum(clickers).over(Window.partitionBy(*ORDER_KEYS))
    other_users = nullifzero(total_users - users)
    click_share = clickers / users
    other_share = (total_clickers - clickers) / other_users
    pooled_share = total_clickers / total_users
    standard_error = sqrt(
        pooled_share * (1 - pooled_share) * (1 / users + 1 / other_users)
    )
    zscore = col("zscore")
    verdict = when(zscore >= critical_z, "better").when(zscore <= -critical_z, "worse")
    return (
        filter_without_pushdown(records, "isshow + isclick > 0 AND uuid != ''")
        .groupBy(*AD_KEYS, "uuid")
        .agg(F.max("isshow").alias("shown"), F.max("isclick").alias("clicked"))
        .filter("shown = 1")
        .groupBy(*AD_KEYS)
        .agg(count("*").alias("user_count"), F.sum("clicked").alias("clicking_users"))
        .select(
            "*",
            click_share.alias("click_share"),
            other_share.alias("others_click_share"),
            try_divide(click_share - other_share, standard_error).alias("zscore"),
        )
        .withColumn("verdict", verdict.otherwise("undecided"))
    )


def compute_exclusive_reach(records: DataFrame) -> DataFrame:
    """Compute total and provider-exclusive reach per advertiser and provider.

    `credited_reach` splits each user equally among the providers that reached them, so it sums to
    the advertiser's total reach.
    """
    provider_count = count("*").over(Window.partitionBy("uuid", "advertisersid"))
    return (
        filter_without_pushdown(records, f"{USER_SHOW_FILTER} AND provider IS NOT NULL")
        .groupBy("advertisersid", "provider", "uuid")
        .agg(*build_metric_aggregates("shows"))
        .withColumn("routes", provider_count)
        .groupBy("advertisersid", "provider")
        .agg(
            *sum_columns("shows"),
            count("*").alias("reach"),
            count_if(col("routes") == 1).alias("exclusive_reach"),
            F.sum(1 / col("routes")).alias("credited_reach"),
        )
    )


def compute_cohort_retention(records: DataFrame) -> DataFrame:
    """Compute daily retention for cohorts of devices grouped by first-seen day."""
    return (
        filter_without_pushdown(records, "uuid != '' AND epoch IS NOT NULL")
        .select("uuid", "day")
        .distinct()
        .withColumn("cohort_day", F.min("day").over(Window.partitionBy("uuid")))
        .groupBy("cohort_day", datediff("day", "cohort_day").alias("days_since"))
        .agg(count("*").alias("active_users"))
        .withColumn(
            "cohort_users", F.max("active_users").over(Window.partitionBy("cohort_day"))
        )
        .withColumn("retention", col("active_users") / col("cohort_users"))
    )


def compute_advertiser_overlap(records: DataFrame) -> DataFrame:
    """Compute shared users and Jaccard similarity for advertiser pairs whose audiences overlap."""
    shows = filter_without_pushdown(
        records, "isshow = 1 AND uuid != '' AND advertisersid != ''"
    )
    pairs = count_shared_members(shows, "advertisersid", "uuid")
    return pairs.select(
        pairs.a.alias("advertiser_a"),
        pairs.b.alias("advertiser_b"),
        pairs.size_a.alias("users_a"),
        pairs.size_b.alias("users_b"),
        pairs.shared.alias("shared_users"),
        (pairs.shared / (pairs.size_a + pairs.size_b - pairs.shared)).alias("jaccard"),
    )


def build_user_profiles(records: DataFrame, num_top_apps: int = 3) -> DataFrame:
    """Build a targeting profile for each device with its activity, latest location and top apps."""
    has_location = expr("epoch IS NOT NULL AND provincename != '' AND cityname != ''")
    location = when(
        has_location, struct("epoch", "record_id", "provincename", "cityname")
    )
    activity = (
        filter_without_pushdown(records, "uuid != ''")
        .groupBy("uuid", "advertisersid")
        .agg(
            *build_metric_aggregates("records", "shows", "clicks"),
            F.min("epoch").alias("earliest"),
            F.max("epoch").alias("latest"),
            F.max(location).alias("place"),
        )
        .groupBy("uuid")
        .agg(
            *sum_columns("records", "shows", "clicks"),
            count_if(col("advertisersid") != "").alias("advertisers"),
            timestamp_seconds(F.min("earliest")).alias("first_seen"),
            timestamp_seconds(F.max("latest")).alias("last_seen"),
            F.max("place")["provincename"].alias("provincename"),
            F.max("place")["cityname"].alias("cityname"),
        )
    )
    app_counts = (
        filter_without_pushdown(records, "uuid != '' AND appid != ''")
        .groupBy("uuid", "appid")
        .count()
    )
    top_apps = (
        top_rows(app_counts, ["uuid"], [desc("count"), "appid"], num_top_apps)
        .groupBy("uuid")
        .agg(
            sort_array(collect_list(struct("place", "appid")))["appid"].alias(
                "top_apps"
            )
        )
    )
    return activity.join(top_apps, "uuid", "left").withColumn(
        "top_apps", coalesce("top_apps", array())
    )
