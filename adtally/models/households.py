"""Household assignment for devices connected through shared IP addresses."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from adtally.operators.components import connected_components
from adtally.operators.joins import lookup_join
from adtally.operators.ranking import top_rows
from adtally.operators.records import filter_without_pushdown
from adtally.session import materialize


def assign_households(records: DataFrame, max_links: int = 20) -> DataFrame:
    """Return each device with its household id (the smallest member uuid) and household size.

    An IP address with more than `max_links` devices is treated as a gateway, and a device with more
    than `max_links` IP addresses as a placeholder id. Their links are ignored because they are not
    evidence of a shared household.
    """
    device_ips = materialize(
        filter_without_pushdown(records, "uuid != ''").select("uuid", "ip").distinct()
    )
    links = device_ips.filter("ip != ''")
    non_hub_links = _drop_hub_links(links, "ip", "uuid", max_links).join(
        _drop_hub_links(links, "uuid", "ip", max_links), ["uuid", "ip"], "semi"
    )
    # A star graph centred on one device per IP address gives the same components as all pairs.
    edges = non_hub_links.select(
        "uuid", F.min("uuid").over(Window.partitionBy("ip"))
    ).toDF("a", "b")
    members = materialize(connected_components(edges).toDF("uuid", "component"))
    households = members.groupBy("component").agg(
        F.min("uuid").alias("home"), count("*").alias("size")
    )
    return (
        device_ips.select("uuid")
        .distinct()
        .join(lookup_join(members, households, ["component"]), "uuid", "left")
        .select(
            "uuid",
            coalesce("home", "uuid").alias("household_id"),
            coalesce("size", lit(1)).alias("household_size"),
        )
    )


def _drop_hub_links(
    links: DataFrame, node_col: str, neighbour_col: str, max_links: int
) -> DataFrame:
    """Drop links whose `node_col` endpoint has more than `max_links` links.

    Only `max_links + 1` rows per node are needed to detect a hub.
    """
    return (
        top_rows(links, [node_col], [neighbour_col], max_links + 1)
        .withColumn("links", F.max("place").over(Window.partitionBy(node_col)))
        .filter(col("links") <= max_links)
        .select("uuid", "ip")
    )
