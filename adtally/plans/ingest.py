"""Plans for parsing, validating and repairing input data."""

from pyspark.sql import DataFrame, SparkSession

from adtally.jobs.ingest import write_lines_by_outcome, write_log_table
from adtally.jobs.upkeep import reprocess_quarantined
from adtally.operators.lines import (
    filter_valid_lines,
    validate_lines,
    filter_invalid_lines,
)
from adtally.reports import feeds, hourly, quality, repairs
from adtally.schema import GROUP_KEYS, LINE_ID
from adtally.session import make_work_path
from adtally.sources.messages import from_stored_messages
from adtally.sources.tables import archive, read_pending_lines, read_table
from adtally.stores.archive import RecordArchive
from adtally.stores.plain import write_table


def pending_file_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List processed and pending log files with their sizes and processing order."""
    files = read_table(spark, data_dir, "log_files")
    return quality.build_file_listing(files, read_table(spark, data_dir, "log_lines"))


def parsed_log_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the pending lines into the 58-column log table, partitioned by report date."""
    lines = read_pending_lines(spark, data_dir)
    known_keys = read_table(spark, data_dir, "audience_keys")
    return write_log_table(lines, known_keys, make_work_path(spark, "log-table")).read()


def archive_done_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the processed logs twice into a copy of the archive, and return the added records."""
    store = RecordArchive(spark, make_work_path(spark, "archive"))
    store.take_over(read_table(spark, data_dir, "ad_records"))
    for _ in range(2):
        store.load(read_table(spark, data_dir, "log_lines"))
    return store.loaded()


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split all lines into accepted and quarantined; return the latter with rejection reasons."""
    lines = read_table(spark, data_dir, "log_lines")
    _, quarantined = write_lines_by_outcome(lines, make_work_path(spark, "lines"))
    return quarantined


def release_quarantined_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess quarantined lines that parse under the corrected rules into catch-up documents."""
    path = make_work_path(spark, "released")
    invalid_lines = filter_invalid_lines(
        validate_lines(read_table(spark, data_dir, "log_lines"), fields=()), *LINE_ID
    )
    return reprocess_quarantined(
        write_table(invalid_lines, f"{path}/quarantine"), f"{path}/documents"
    )


def repair_shifted_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair fields shifted by commas in app names; return the affected impressions and cost."""
    repaired = repairs.repair_shifted_fields(read_table(spark, data_dir, "log_lines"))
    return repaired.select(
        *LINE_ID, "status", "commas", "appname", "uuid", "isshow", "cost"
    )


def recover_glued_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover records that reports miss because they are concatenated onto another line."""
    recovered = repairs.split_concatenated_records(
        read_table(spark, data_dir, "log_lines")
    )
    return recovered.select(
        *LINE_ID, "part", *GROUP_KEYS, "uuid", "isshow", "isclick", "cost"
    )


def field_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each of the archive's 46 fields to help detect faulty producers."""
    return quality.profile_fields(read_table(spark, data_dir, "ad_records"))


def log_file_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report errors, duplicates and time range per log file to help detect faulty collectors."""
    return feeds.compute_file_health(
        validate_lines(read_table(spark, data_dir, "log_lines"))
    )


def collector_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each collector's hourly record count with its traffic share to detect outages."""
    return feeds.compute_collector_shortfalls(archive(spark, data_dir))


def message_offset_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the offset ranges delivered by each partition to detect lost messages."""
    return feeds.find_offset_ranges(read_table(spark, data_dir, "ad_messages"))


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile arrival delays per collector to help choose when to finalize an hourly window."""
    messages = from_stored_messages(read_table(spark, data_dir, "ad_messages"))
    return feeds.compute_arrival_delays(validate_lines(messages))


def file_stream_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the file and message feeds, reporting unmatched records and each feed's cost."""
    file_lines = read_table(spark, data_dir, "log_lines")
    messages = from_stored_messages(read_table(spark, data_dir, "ad_messages"))
    return quality.reconcile_feeds(
        filter_valid_lines(validate_lines(file_lines)),
        filter_valid_lines(validate_lines(messages)),
    )


def reconciled_hourly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the hourly report over the deduplicated union of both feeds."""
    file_lines = read_table(spark, data_dir, "log_lines").select("line")
    messages = from_stored_messages(read_table(spark, data_dir, "ad_messages")).select(
        "line"
    )
    documents = hourly.aggregate_hourly_distinct(
        filter_valid_lines(validate_lines(file_lines.union(messages)))
    )
    return write_table(documents, make_work_path(spark, "reconciled"))


def dedupe_log_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deduplicated archive, and return each record's copy count and excess cost."""
    deduplicated_df = quality.deduplicate_records(archive(spark, data_dir))
    stored_df = write_table(deduplicated_df, make_work_path(spark, "kept"))
    return stored_df.select(
        "record_id", "sessionid", "advertisersid", "copies", "excess_cost"
    )
