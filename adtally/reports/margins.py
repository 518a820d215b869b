"""Margin history built from parsed margin service documents."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lit,
    max_by,
    min_by,
    row_number,
    when,
)

from adtally.operators.ranking import first_rows, with_global_row_number
from adtally.sources.margin_service import FETCH_ORDER, filter_valid_margins


def get_margins_by_document(entries_df: DataFrame) -> DataFrame:
    """Return one row per document and valid margin, or a null-advertiser row if it has none."""
    documents_df = entries_df.select(*FETCH_ORDER, "good").distinct()
    margins_df = filter_valid_margins(entries_df).select(
        "fetch_id", "advertiser_id", "margin"
    )
    return documents_df.join(margins_df, "fetch_id", "left").select(
        "fetch_id", "advertiser_id", "fetched_at", "good", "margin"
    )


def get_latest_margins(entries_df: DataFrame) -> DataFrame:
    """Return the latest valid margin for each advertiser."""
    newest_first = [desc(name) for name in FETCH_ORDER]
    return first_rows(filter_valid_margins(entries_df), ["advertiser_id"], newest_first)


def build_margin_versions(entries_df: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each advertiser's margin.

    Every valid document is a full snapshot, so a version ends at the first snapshot that changes
    or omits the margin. Invalid documents are ignored.
    """
    snapshots_df = entries_df.filter("good").select(*FETCH_ORDER).distinct()
    numbered_df = with_global_row_number(snapshots_df, FETCH_ORDER).withColumnRenamed(
        "place", "turn"
    )
    next_snapshots_df = numbered_df.select(col("turn") - 1, "fetched_at").toDF(
        "turn", "replaced_at"
    )
    timeline_df = numbered_df.drop("fetched_at").join(next_snapshots_df, "turn", "left")
    # Gaps and islands: `turn` minus row number is constant for consecutive snapshots of one margin.
    margin_window = Window.partitionBy("advertiser_id", "margin").orderBy("turn")
    return (
        filter_valid_margins(entries_df)
        .join(timeline_df, "fetch_id")
        .withColumn("run", col("turn") - row_number().over(margin_window))
        .groupBy("advertiser_id", "margin", "run")
        .agg(
            min_by("fetch_id", "turn").alias("first_fetch_id"),
            F.min("fetched_at").alias("valid_from"),
            max_by("replaced_at", "turn").alias("valid_to"),
            count("*").alias("fetches"),
        )
        .select(
            "advertiser_id",
            "first_fetch_id",
            "margin",
            "valid_from",
            "valid_to",
            "fetches",
        )
    )


def classify_dimension_changes(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Label each dimension row as inserted, updated or unchanged, and add its `old_margin`."""
    old_margins_df = before_df.select(
        "advertiser_id", col("margin").alias("old_margin"), lit(True).alias("existed")
    )
    outcome = (
        when(col("existed").isNull(), "inserted")
        .when(col("margin").eqNullSafe(col("old_margin")), "unchanged")
        .otherwise("updated")
    )
    return after_df.join(old_margins_df, "advertiser_id", "left").select(
        "advertiser_id", "margin", "old_margin", "fetch_id", outcome.alias("outcome")
    )
