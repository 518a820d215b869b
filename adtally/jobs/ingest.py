"""Ingestion jobs for a table of raw log lines keyed by `file_name` and `line_no`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from adtally.jobs.margins import MarginFeed
from adtally.operators.first_seen import (
    get_first_occurrences,
    flag_first_occurrences,
    log_order,
    deduplicate_by_row_key,
    drop_known_keys,
)
from adtally.operators.lines import (
    filter_valid_lines,
    validate_lines,
    checked_once,
    filter_invalid_lines,
)
from adtally.reports.hourly import aggregate_hourly, apply_margins, with_new_audience
from adtally.reports.sql_reports import (
    DOCUMENTS_SQL,
    ReportSet,
    build_log_table,
    run_sql,
)
from adtally.rules import ParsingRules
from adtally.schema import GROUP_KEYS, LINE_ID, to_ddl
from adtally.stores.dated_table import (
    PARTITION_COLUMN,
    DatePartitionedTable,
    repartition_by_date,
)
from adtally.stores.plain import write_table
from adtally.stores.report_store import ReportStore


def write_lines_by_outcome(lines: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Partition lines into `outcome=accepted` and `outcome=quarantined` under `path` in one pass.

    Returns both stored partitions after reconciling the input and output row counts.
    """
    outcome = when(col("reason").isNull(), "accepted").otherwise("quarantined")
    validated = validate_lines(lines).select(*LINE_ID, "line", "field_count", "reason")
    stored = write_table(validated.withColumn("outcome", outcome), path, "outcome")
    input_count = lines.count()
    output_count = stored.count()
    if input_count != output_count:
        raise RuntimeError(
            f"{input_count} lines were read but {output_count} were accepted or quarantined"
        )
    return (
        stored.filter("outcome = 'accepted'").drop("outcome", "reason"),
        stored.filter("outcome = 'quarantined'").drop("outcome"),
    )


def write_log_table(
    lines: DataFrame, known_keys: DataFrame, path: str
) -> DatePartitionedTable:
    """Write the 58-column log `table` and the `quarantine` under `path`."""
    with checked_once(lines, keep_lines=True) as validated:
        records = _quarantine_invalid_lines(validated, path)
        flagged = _flag_new_audience(
            records,
            drop_known_keys(_get_first_occurrences(records, "line"), known_keys),
        )
        # Lines are split into all their fields only after the last shuffle and sort.
        rows = build_log_table(repartition_by_date(flagged), *LINE_ID, PARTITION_COLUMN)
        table = DatePartitionedTable(
            lines.sparkSession,
            f"{path}/table",
            to_ddl(rows.drop(PARTITION_COLUMN).schema),
        )
        table.create(rows)
    return table


def write_hourly_report(
    lines: DataFrame, known_keys: DataFrame, path: str
) -> DataFrame:
    """Write the `report` of all ten metrics and the `quarantine` under `path`; return the report.

    Only partial aggregates and one row per audience key and input partition are shuffled. To avoid
    shuffling records, new keys are counted per group directly rather than via the view's flags.
    """
    with checked_once(lines) as validated:
        records = _quarantine_invalid_lines(validated, path)
        new_occurrences = _get_new_occurrences(
            records, known_keys, tie_break="logged_ids"
        )
        documents = run_sql(
            build_log_table(
                _flag_new_audience(_with_raw_line(records, lines), new_occurrences)
            ),
            DOCUMENTS_SQL,
        )
        return write_table(
            with_new_audience(documents, new_occurrences), f"{path}/report"
        )


def run_reports(
    lines: DataFrame, reports: ReportSet, path: str, known_keys: DataFrame | None = None
) -> dict[str, DataFrame]:
    """Run SQL reports over all lines, sharing a single scan of the input.

    Each report is written to `reports/NAME` under `path` and returned as stored. All queries are
    analysed before the first write, so an invalid query leaves no partial report output.
    """
    keep_lines = reports.wants_whole_lines()
    with checked_once(
        lines, fields=reports.named_fields(), keep_lines=keep_lines
    ) as validated:
        records = _quarantine_invalid_lines(validated, path)
        if not keep_lines:
            records = _with_raw_line(records, lines)
        table = build_log_table(
            _flag_new_audience(records, _get_new_occurrences(records, known_keys))
        )
        report_dfs = {name: run_sql(table, sql) for name, sql in reports.items()}
        return {
            name: write_table(df, f"{path}/reports/{name}")
            for name, df in report_dfs.items()
        }


def write_stateless_report(
    lines: DataFrame, margins: DataFrame, rules: ParsingRules, path: str
) -> DataFrame:
    """Write and return all ten metrics for the lines, assuming no prior audience state."""
    with checked_once(lines, rules) as validated:
        records = _quarantine_invalid_lines(validated, path)
        documents = aggregate_hourly(apply_margins(records, margins, rules))
        first_occurrences = get_first_occurrences(
            records, log_order("logged_ids"), GROUP_KEYS, rules
        )
        return write_table(
            with_new_audience(documents, first_occurrences), f"{path}/report"
        )


def report_with_margins(
    lines: DataFrame, feed: MarginFeed, store: ReportStore, batch_id: str
) -> None:
    """Apply the feed's margins and store one set of documents, without detecting new audience."""
    margins = feed.margins_for(batch_id)
    with checked_once(
        lines.select(col("file_name").alias("source"), "line")
    ) as validated:
        store.quarantine.append(batch_id, filter_invalid_lines(validated, "source"))
        records = (
            filter_valid_lines(validated)
            if margins is None
            else apply_margins(filter_valid_lines(validated), margins)
        )
        store.documents.append(batch_id, aggregate_hourly(records))


def _quarantine_invalid_lines(validated: DataFrame, path: str) -> DataFrame:
    """Write invalid lines to the quarantine table and return the valid records."""
    write_table(filter_invalid_lines(validated, *LINE_ID), f"{path}/quarantine")
    return filter_valid_lines(validated)


def _with_raw_line(records: DataFrame, lines: DataFrame) -> DataFrame:
    """Join the raw `line` back onto cached records. Catalyst prunes the join if it is unused."""
    raw_lines = lines.groupBy(*LINE_ID).agg(F.max("line").alias("line"))
    return records.drop("line").join(raw_lines, list(LINE_ID), "left")


def _get_first_occurrences(records: DataFrame, tie_break: str) -> DataFrame:
    return get_first_occurrences(
        records, log_order(tie_break, *LINE_ID), [*LINE_ID, *GROUP_KEYS]
    )


def _get_new_occurrences(
    records: DataFrame, known_keys: DataFrame | None, tie_break: str = "line"
) -> DataFrame:
    first_occurrences = deduplicate_by_row_key(
        _get_first_occurrences(records, tie_break)
    )
    return (
        first_occurrences
        if known_keys is None
        else drop_known_keys(first_occurrences, known_keys)
    )


def _flag_new_audience(records: DataFrame, new_occurrences: DataFrame) -> DataFrame:
    # `line_no` comes first because it sorts much faster than file names, which share a prefix.
    return flag_first_occurrences(records, new_occurrences, ["line_no", "file_name"])
