"""Maintenance jobs for the report store, the hourly totals and the audience state."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_distinct,
    current_timestamp,
    least,
    lit,
    timestamp_seconds,
    when,
    zeroifnull,
)

from adtally.functions.keys import (
    audience_id,
    explode_audience_keys,
    event_key,
    event_kind,
)
from adtally.operators.joins import lookup_join
from adtally.operators.lines import filter_valid_lines, validate_lines
from adtally.operators.records import filter_without_pushdown
from adtally.operators.totals import build_metric_aggregates, sum_columns
from adtally.reports.hourly import aggregate_hourly, merge_partials
from adtally.rules import CORRECTED_RULES
from adtally.schema import DOCUMENT_SCHEMA, GROUP_KEYS, SUM_COLUMNS, to_ddl
from adtally.session import materialize
from adtally.stores.audience_state import AudienceState
from adtally.stores.batch_table import BatchTable
from adtally.stores.dated_table import DatePartitionedTable
from adtally.stores.keyed_table import UpsertTable
from adtally.stores.plain import write_table


class HourlyTotals:
    """Running totals with one row per group. Each log file is applied exactly once.

    `from_documents` and `from_logs` flag the sources that contributed to a row. Per-file aggregates
    are written to a ledger before they are merged. The ledger tracks which files were applied
    and lets the next call complete an interrupted merge after a crash.
    """

    _ORIGINS = ("from_documents", "from_logs")

    def __init__(self, spark: SparkSession, path: str):
        document_ddl = to_ddl(DOCUMENT_SCHEMA)
        schema = f"{document_ddl}, from_documents boolean, from_logs boolean"
        self.table = UpsertTable(spark, f"{path}/totals", schema, GROUP_KEYS)
        self.ledger = BatchTable(
            spark, f"{path}/ledger", f"file_name string, {document_ddl}"
        )

    def start_from(self, documents: DataFrame) -> None:
        """Initialise a new table with the totals of the stored documents."""
        self.table.upsert(
            "start", self._marked(merge_partials(documents), "from_documents")
        )

    def applied_files(self) -> DataFrame:
        """Return the `file_name` of every file that has contributed to the totals."""
        return self.ledger.read().select("file_name").distinct()

    def apply(self, lines: DataFrame) -> None:
        """Add valid lines to the totals, skipping files that have already been applied."""
        previous_batch_ids = self.ledger.batch_ids()
        if previous_batch_ids:
            self._fold_in(previous_batch_ids[-1])
            applied_df = materialize(
                self.applied_files().withColumn("applied", lit(True))
            )
            lines = lookup_join(lines, applied_df, ["file_name"]).filter(
                "applied IS NULL"
            )
        batch_id = f"logs-{len(previous_batch_ids):08d}"
        self.ledger.append(
            batch_id,
            aggregate_hourly(filter_valid_lines(validate_lines(lines)), "file_name"),
        )
        self._fold_in(batch_id)

    def _fold_in(self, batch_id: str) -> None:
        increment_df = self._marked(
            self.ledger.read_batch(batch_id).drop("file_name"), "from_logs"
        )
        origin_aggs = (bool_or(name).alias(name) for name in self._ORIGINS)
        self.table.accumulate(
            batch_id, increment_df, *sum_columns(*SUM_COLUMNS), *origin_aggs
        )

    def _marked(self, documents: DataFrame, origin: str) -> DataFrame:
        return documents.withColumns(
            {name: lit(name == origin) for name in self._ORIGINS}
        )


def deduplicate_batch_writes(
    documents: DataFrame, path: str
) -> tuple[DataFrame, DataFrame]:
    """Split a store into `outcome=kept` (the latest write of each batch) and `outcome=removed`.

    Both partitions are written to `path` in one pass and returned, with each batch's `writes` count.
    """
    batch_stats_df = documents.groupBy("batch_id").agg(
        F.max("written_at").alias("last_write"),
        count_distinct("written_at").alias("writes"),
    )
    outcome = when(col("written_at") == col("last_write"), "kept").otherwise("removed")
    classified_df = lookup_join(
        documents, materialize(batch_stats_df), ["batch_id"]
    ).withColumn("outcome", outcome)
    stored_df = write_table(classified_df.drop("last_write"), path, "outcome")
    return (
        stored_df.filter("outcome = 'kept'").drop("outcome"),
        stored_df.filter("outcome = 'removed'").drop("outcome"),
    )


def backfill(
    store: DatePartitionedTable, records: DataFrame, dates: Sequence[str]
) -> None:
    """Overwrite the partitions for `dates` with one document per group of archived records."""
    store.restate(
        dates,
        aggregate_hourly(
            filter_without_pushdown(records, col("reqdate").isin(list(dates)))
        ),
    )


def reprocess_quarantined(quarantine: DataFrame, path: str) -> DataFrame:
    """Write and return documents for the quarantined lines that pass the corrected rules.

    Adding them to the stored documents restores the missing shows and cost.
    """
    valid_df = filter_valid_lines(
        validate_lines(quarantine.select("line"), CORRECTED_RULES, fields=())
    )
    return write_table(aggregate_hourly(valid_df), path)


def seed_corrected_audience(state: AudienceState, records: DataFrame) -> None:
    """Seed the state with keys derived from archived records under the corrected rules.

    Stored keys cannot be parsed back into ids, so seeding is needed to switch rules without counting
    every user as new. A key's `written_at` is its earliest event time, or null if it has none.
    """
    events_df = filter_without_pushdown(records, event_kind().isNotNull())
    first_seen = timestamp_seconds(F.min("epoch")).alias("written_at")
    state.take_over(events_df.groupBy(event_key().alias("row_key")).agg(first_seen))


def rebuild_audience(
    state: AudienceState, records: DataFrame, audit_path: str
) -> DataFrame:
    """Merge the keys of archived records into the state, and switch to the compacted result.

    Returns the audit table written to `audit_path`, with each key's `origin`, its count of archived
    `records`, and its `first_seen` timestamp.
    """

    def restore_keys(state_df: DataFrame) -> DataFrame:
        merged_df = write_table(_merge_archived_keys(state_df, records), audit_path)
        timestamped_df = merged_df.withColumn(
            "written_at", coalesce("written_at", current_timestamp())
        )
        return timestamped_df.select(state_df.columns)

    state.rewrite(restore_keys)
    audit_schema = "row_key string, origin string, records bigint, first_seen timestamp"
    return state.spark.read.schema(audit_schema).parquet(audit_path)


def _merge_archived_keys(state_df: DataFrame, records: DataFrame) -> DataFrame:
    # Aggregate twice because one ad's show key can collide with another ad's click key.
    archived_df = (
        records.groupBy(audience_id().alias("audience"))
        .agg(*build_metric_aggregates("records"), F.min("epoch").alias("epoch"))
        .select(explode_audience_keys(col("audience")), "records", "epoch")
        .repartition("row_key")
        .groupBy("row_key")
        .agg(
            *sum_columns("records"),
            timestamp_seconds(F.min("epoch")).alias("archived_at"),
        )
    )
    origin = (
        when(col("records").isNull(), "state")
        .when(col("written_at").isNull(), "archive")
        .otherwise("both")
    )
    return state_df.join(archived_df, "row_key", "full").select(
        *state_df.columns,
        origin.alias("origin"),
        zeroifnull("records").alias("records"),
        least("written_at", "archived_at").alias("first_seen"),
    )
