"""Ad delivery reports by region, grid cell, app and device type."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    expr,
    floor,
    grouping,
    sequence,
    try_divide,
    when,
)

from adtally.functions.text import as_number
from adtally.operators.records import filter_without_pushdown
from adtally.operators.totals import (
    cube,
    build_metric_aggregates,
    most_frequent,
    roll_up,
    sum_if,
    sum_columns,
)

REGION_GRAINS = {"provincename": "province", "cityname": "city", "district": "district"}
TERMINAL_COLUMNS = ("ispid", "networkmannerid", "client", "devicetype")
DELIVERY_METRICS = ("records", "bids", "wins", "shows", "clicks", "payment", "cost")


def aggregate_by_region(records: DataFrame) -> DataFrame:
    """Aggregate delivery and spend by district, with city, province and grand totals."""
    district_totals = records.groupBy(*REGION_GRAINS).agg(
        *build_metric_aggregates(*DELIVERY_METRICS)
    )
    return roll_up(district_totals, REGION_GRAINS, *sum_columns(*DELIVERY_METRICS))


def aggregate_by_terminal(records: DataFrame) -> DataFrame:
    """Build a delivery and spend cube over carrier, network, OS and device type."""
    # Pre-aggregate to the finest grain, since the cube replicates each input row 16 times.
    base_totals = records.groupBy(*TERMINAL_COLUMNS).agg(
        *build_metric_aggregates(*DELIVERY_METRICS)
    )
    return cube(base_totals, TERMINAL_COLUMNS, *sum_columns(*DELIVERY_METRICS))


def aggregate_by_app(records: DataFrame) -> DataFrame:
    """Aggregate delivery, spend and reach per app, using its most frequently logged name."""
    app_name = when(col("appname") != "", col("appname"))
    viewer_id = when(col("isshow") == 1, col("device_id"))
    # Grouping sets give per-name and per-viewer rows in one scan. Only per-name rows are summed.
    return (
        records.withColumn("viewer", viewer_id)
        .groupingSets(
            [["appid", "appname"], ["appid", "viewer"]], "appid", "appname", "viewer"
        )
        .agg(
            *build_metric_aggregates(*DELIVERY_METRICS),
            (grouping("appname") == 0).alias("per_name"),
        )
        .groupBy("appid")
        .agg(
            most_frequent(app_name, "records").alias("appname"),
            count(app_name).alias("name_variants"),
            *(
                sum_if(col("per_name"), metric).alias(metric)
                for metric in DELIVERY_METRICS
            ),
            count("viewer").alias("shown_users"),
        )
        .withColumn("click_rate", try_divide("clicks", "shows"))
    )


def aggregate_by_grid_cell(records: DataFrame, cells_per_degree: int = 4) -> DataFrame:
    """Count impressions and clicks for each grid cell and its 3x3 neighbourhood."""
    points = filter_without_pushdown(records, "isshow + isclick > 0").withColumns(
        {"x": as_number(col("lng")), "y": as_number(col("lat"))}
    )
    x, y = (
        floor(col(axis) * cells_per_degree).cast("int").alias(axis) for axis in "xy"
    )
    cells = (
        filter_without_pushdown(
            points, "abs(x) <= 180 AND abs(y) <= 90 AND (x != 0 OR y != 0)"
        )
        .groupBy(x, y)
        .agg(
            *build_metric_aggregates("shows", "clicks"),
            count_distinct("device_id").alias("user_count"),
        )
    )
    # Explode each cell's counts over its 3x3 neighbourhood, then keep only the non-empty cells.
    is_source_cell = expr("cell_x = x AND cell_y = y")
    count_columns = ("shows", "clicks", "user_count")
    return (
        cells.withColumn("cell_x", explode(sequence(cells.x - 1, cells.x + 1)))
        .withColumn("cell_y", explode(sequence(cells.y - 1, cells.y + 1)))
        .groupBy("cell_x", "cell_y")
        .agg(
            *(
                F.max(when(is_source_cell, col(name))).alias(name)
                for name in count_columns
            ),
            F.sum("shows").alias("area_shows"),
            F.sum("clicks").alias("area_clicks"),
        )
        .filter("shows IS NOT NULL")
        .withColumn("area_click_rate", try_divide("area_clicks", "area_shows"))
    )
