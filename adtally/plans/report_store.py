"""Plans for maintaining the report store and computing campaign metrics from it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from adtally.jobs.upkeep import HourlyTotals, backfill, deduplicate_batch_writes
from adtally.reports import campaigns
from adtally.reports.hourly import merge_partials
from adtally.schema import GROUP_KEYS, SUM_COLUMNS
from adtally.session import make_work_path
from adtally.sources.tables import (
    SCHEMAS,
    archive,
    read_pending_lines,
    read_stored_documents,
)
from adtally.stores.dated_table import DatePartitionedTable
from adtally.stores.documents import export_documents, read_export
from adtally.stores.plain import write_table

BACKFILL_DATES = ("20240329", "20240330", "20240331")


def merge_report_partials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the stored documents into a table with one row of totals per ad and hour."""
    totals = merge_partials(
        read_stored_documents(spark, data_dir),
        GROUP_KEYS,
        count("*").alias("documents"),
        F.max("written_at").alias("last_written_at"),
    )
    return write_table(totals, make_work_path(spark, "totals"))


def report_totals_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the pending lines into the totals of the stored documents, and return the table."""
    totals = HourlyTotals(spark, make_work_path(spark, "totals"))
    totals.start_from(read_stored_documents(spark, data_dir))
    totals.apply(read_pending_lines(spark, data_dir))
    outcome = (
        when(~col("from_logs"), "kept")
        .when(col("from_documents"), "updated")
        .otherwise("inserted")
    )
    return totals.table.read().select(
        *GROUP_KEYS, *SUM_COLUMNS, outcome.alias("outcome")
    )


def drop_reappended_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate batches that were appended again after a crash, keeping the latest write."""
    deduplicated_df, _ = deduplicate_batch_writes(
        read_stored_documents(spark, data_dir), make_work_path(spark, "cleaned")
    )
    return deduplicated_df


def report_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored documents as JSON Lines, and read the export back."""
    export = export_documents(
        read_stored_documents(spark, data_dir), make_work_path(spark, "exports")
    )
    return read_export(spark, export)


def report_date_backfill(
    spark: SparkSession, data_dir: str, dates: Sequence[str] = BACKFILL_DATES
) -> DataFrame:
    """Backfill `dates` from the archive into a store copy; return totals by date and advertiser."""
    store = DatePartitionedTable(
        spark, make_work_path(spark, "reports"), SCHEMAS["stored_reports"]
    )
    store.create(read_stored_documents(spark, data_dir))
    backfill(store, archive(spark, data_dir), dates)
    keys = ["reqdate", "advertisersid"]
    totals = merge_partials(store.read(), keys, count("*").alias("documents"))
    is_backfilled = col("reqdate").isin(list(dates)).eqNullSafe(True).alias("restated")
    return totals.select(*keys, is_backfilled, "documents", *SUM_COLUMNS)


def campaign_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals, rates and unit prices at each level from creative up to platform."""
    return campaigns.rollup(read_stored_documents(spark, data_dir))


def top_creatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three creatives by clicks per advertiser and day."""
    return campaigns.rank_top_creatives(read_stored_documents(spark, data_dir))


def order_spend_pacing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each order's spend by hour with the same point on the previous day."""
    return campaigns.compute_spend_pacing(read_stored_documents(spark, data_dir))


def hourly_show_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes and drops in each advertiser's impressions against the preceding 24 hours."""
    return campaigns.detect_show_anomalies(read_stored_documents(spark, data_dir))
