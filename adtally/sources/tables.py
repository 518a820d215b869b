"""Readers for the platform's Parquet tables, each stored as `<name>.parquet` in one data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, zeroifnull

from adtally.operators.records import from_columns
from adtally.schema import (
    DOCUMENT_SCHEMA,
    LOG_FIELDS,
    MESSAGE_ID_SCHEMA,
    SUM_COLUMNS,
    to_ddl,
    build_string_ddl,
)
from adtally.sources.log_folder import is_pending

# Explicit schemas avoid opening files just for schema inference.
SCHEMAS = {
    "ad_records": f"record_id bigint, {build_string_ddl(LOG_FIELDS)}",
    "log_lines": "file_name string, line_no bigint, line string",
    "log_files": "file_name string, modified_at timestamp",
    "ad_messages": f"{MESSAGE_ID_SCHEMA}, arrived_at timestamp, msg_key string, msg_value string",
    "audience_keys": "row_key string, written_at timestamp",
    "stored_reports": (
        f"doc_id bigint, batch_id string, written_at timestamp, {to_ddl(DOCUMENT_SCHEMA)}"
    ),
    "advertiser_margins": "advertiser_id string, margin double",
    "margin_documents": "fetch_id bigint, fetched_at timestamp, body string",
    "click_reviews": "review_id bigint, record_id bigint, reviewed_at timestamp, verdict string",
}


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path to a table's file or folder."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table using its schema from `SCHEMAS`."""
    return spark.read.schema(SCHEMAS[name]).parquet(get_table_path(data_dir, name))


def archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read, trim and parse the archived records, keeping their `record_id`."""
    return from_columns(read_table(spark, data_dir, "ad_records"))


def read_pending_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lines of log files that are not marked done."""
    return read_table(spark, data_dir, "log_lines").filter(is_pending(col("file_name")))


def read_stored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents from earlier runs, replacing null sums from legacy writers with 0."""
    reports_df = read_table(spark, data_dir, "stored_reports")
    return reports_df.withColumns({name: zeroifnull(name) for name in SUM_COLUMNS})
