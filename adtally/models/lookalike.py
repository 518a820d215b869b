"""Lookalike scores: personalised PageRank over the graph of devices and the apps they use."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, broadcast, col, count_if

from adtally.operators.joins import fits_broadcast, lookup_join
from adtally.operators.records import filter_without_pushdown
from adtally.session import cached, materialize


def lookalike_scores(
    records: DataFrame, advertiser_id: str, steps: int = 10, restart: float = 0.15
) -> DataFrame:
    """Score each device by proximity to the seeds, the devices that clicked the advertiser's ads.

    Seeds start with equal scores that sum to 1. Each iteration propagates scores evenly from devices
    to their apps and back, teleporting to the seeds with probability `restart`. Devices without an
    app are excluded.
    """
    is_seed_click = (col("isclick") == 1) & (col("advertisersid") == advertiser_id)
    device_apps = materialize(
        filter_without_pushdown(records, "uuid != ''")
        .groupBy("uuid", "appid")
        .agg(bool_or(is_seed_click).alias("clicked"))
    )
    links = device_apps.filter("appid != ''").select("uuid", "appid")
    # A click marks its device as a seed even if the click record has no app id.
    devices = materialize(
        device_apps.groupBy("uuid")
        .agg(
            bool_or("clicked").alias("is_seed"),
            count_if(col("appid") != "").alias("apps"),
        )
        .filter("apps > 0")
    )
    num_seeds = devices.filter("is_seed").count()
    devices = devices.withColumn("base", col("is_seed").cast("int") / max(num_seeds, 1))
    propagate = (
        _propagate_by_broadcast
        if fits_broadcast(links.groupBy("appid").count())
        else _propagate_by_joins
    )
    return propagate(links, devices, steps, restart).select("uuid", "is_seed", "score")


def _propagate_by_broadcast(
    links: DataFrame, devices: DataFrame, steps: int, restart: float
) -> DataFrame:
    """Propagate scores by partitioning links by device once and broadcasting one value per app.

    Used when there are few apps. A device has at most one link per app, so its links fit in one task.
    """
    links = links.join(devices, "uuid").repartition("uuid").sortWithinPartitions("uuid")
    incoming_score = F.sum("share").over(Window.partitionBy("uuid"))
    score = restart * col("base") + (1 - restart) * incoming_score
    with cached(links):
        scored_links = links.withColumn("score", col("base"))
        for _ in range(steps):
            app_shares = broadcast(materialize(_app_shares(scored_links)))
            scored_links = links.join(app_shares, "appid", "left").withColumn(
                "score", score
            )
        return materialize(
            scored_links.groupBy("uuid", "is_seed").agg(F.max("score").alias("score"))
        )


def _propagate_by_joins(
    links: DataFrame, devices: DataFrame, steps: int, restart: float
) -> DataFrame:
    """Propagate scores on any graph with a join in each direction, salting hot devices and apps."""
    score = restart * col("base") + (1 - restart) * col("received")
    scored_devices = devices.withColumn("score", col("base"))
    for _ in range(steps):
        app_shares = materialize(
            _app_shares(lookup_join(links, scored_devices, ["uuid"]))
        )
        contributions = lookup_join(links, app_shares, ["appid"])
        incoming_scores = contributions.groupBy("uuid").agg(
            F.sum("share").alias("received")
        )
        scored_devices = materialize(
            devices.join(incoming_scores, "uuid").withColumn("score", score)
        )
    return scored_devices


def _app_shares(scored_links: DataFrame) -> DataFrame:
    """Compute the score that each app contributes to each of its devices."""
    return scored_links.groupBy("appid").agg(
        avg(col("score") / col("apps")).alias("share")
    )
