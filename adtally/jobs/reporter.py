"""Per-batch reporting logic shared by the batch and streaming jobs."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id, zeroifnull

from adtally.jobs.margins import MarginFeed, MarginHistory
from adtally.operators.first_seen import (
    get_first_occurrences,
    flag_first_occurrences,
    deduplicate_by_row_key,
)
from adtally.operators.lines import (
    filter_valid_lines,
    checked_once,
    filter_invalid_lines,
)
from adtally.operators.ranking import Order
from adtally.reports.hourly import aggregate_hourly, with_new_audience
from adtally.reports.sql_reports import ReportSet, build_log_table, run_sql_per_source
from adtally.rules import STANDARD_RULES, ParsingRules
from adtally.schema import (
    GROUP_KEYS,
    LOG_TABLE_SCHEMA,
    MESSAGE_ID,
    to_ddl,
    create_empty_df,
)
from adtally.session import cached, materialize
from adtally.stores.audience_state import AudienceState
from adtally.stores.batch_table import StagedBatch
from adtally.stores.documents import DocumentSink
from adtally.stores.report_store import ReportStore


@dataclass(frozen=True)
class Batch:
    """Log lines that are processed together and stored under one batch id.

    Attributes:
        lines: rows of `source` and `line`. Documents are aggregated per source.
        sources: all source names, including empty sources, or None to infer them from the lines.
        order: sort order that determines which line a new audience key is attributed to.
        min_fields: lines with fewer fields are dropped rather than quarantined.
    """

    job: str
    id: str
    lines: DataFrame
    sources: Sequence[str] | None
    order: Order
    min_fields: int = 0


@dataclass(frozen=True)
class Reporter:
    """Writes a batch's quarantined lines, new audience keys, SQL reports and documents.

    Every write is idempotent per batch id, so replaying a batch after a crash completes the
    missing outputs without creating duplicates.

    Attributes:
        margins: the margin provider. If None, payment is the cost, floored at zero.
        reports: additional SQL reports to run over each source.
        sink: an optional document store that also receives the documents.
    """

    store: ReportStore
    audience: AudienceState
    margins: MarginFeed | MarginHistory | None = None
    reports: ReportSet = field(default_factory=ReportSet)
    sink: DocumentSink | None = None
    rules: ParsingRules = STANDARD_RULES

    def __post_init__(self) -> None:
        # Fail fast on invalid SQL rather than partway through the first batch.
        for name in self.reports:
            self._empty_result(name)

    def report(
        self, batch: Batch, then: Callable[[DataFrame], object] | None = None
    ) -> None:
        """Write all outputs of a batch from a single scan and pass the validated lines to `then`.

        Documents are aggregated once, staged, sent to the sink and then committed. A replay resumes
        from the staged documents if they exist, and scans the lines only if `then` reads them.
        """
        self.audience.reserve_for(self.rules)
        staged = self.store.documents.draft(batch.id, batch.sources)
        lines, has_sql = batch.lines, bool(self.reports)
        with checked_once(
            lines, self.rules, self.reports.named_fields(), has_sql
        ) as validated:
            if not self._is_prepared(batch, staged):
                self._prepare(batch, validated, staged)
            if self.sink:
                self.sink.send(batch.id, staged.read())
            self.store.documents.append(batch.id, staged)
            if then:
                then(validated)

    def has_reported(self, batch_id: str) -> bool:
        """Return whether all outputs of a batch are stored. Documents are committed last."""
        return self.store.documents.has(batch_id)

    def totals(self, *group_cols: str) -> DataFrame:
        """Sum all ten metrics per group over stored data, optionally split by `job` or `source`."""
        return with_new_audience(
            self.store.documents.read(), self.audience.credits(), *group_cols
        )

    def results(self, report_name: str) -> DataFrame:
        """Return the stored results of an SQL report for each `report_source`."""
        table = self.store.results(report_name)
        return table.read() if table.size() else self._empty_result(report_name)

    def source_summary(self) -> DataFrame:
        """Summarise the stored outputs per file or minute of messages, for auditing a run."""
        outputs = {
            "documents": self.store.documents.read(),
            "quarantined": self.store.quarantine.read(),
            "new_keys": self.audience.credits(),
        }
        with_counts = (df.withColumn(name, lit(1)) for name, df in outputs.items())
        unioned = reduce(
            lambda a, b: a.unionByName(b, allowMissingColumns=True), with_counts
        )
        metric_cols = (
            "documents",
            "quarantined",
            "isshowsum",
            "isclicksum",
            "costsum",
            "new_keys",
        )
        return unioned.groupBy("source").agg(
            *(zeroifnull(F.sum(c)).alias(c) for c in metric_cols)
        )

    def _is_prepared(self, batch: Batch, staged: StagedBatch) -> bool:
        tables = [
            self.store.quarantine,
            self.audience,
            *map(self.store.results, self.reports),
        ]
        return staged.exists() and all(table.has(batch.id) for table in tables)

    def _prepare(self, batch: Batch, validated: DataFrame, staged: StagedBatch) -> None:
        """Write the quarantined lines, audience keys, SQL reports and staged documents."""
        records = priced = filter_valid_lines(validated)
        # Apply margins first so that a failed fetch aborts the batch before anything is written.
        if self.margins:
            priced = self.margins.price(batch.id, records, self.rules)
        lineage_cols = [
            name for name in ("source", *MESSAGE_ID) if name in batch.lines.columns
        ]
        invalid_lines = filter_invalid_lines(validated, *lineage_cols).filter(
            col("field_count") >= batch.min_fields
        )
        self.store.quarantine.append(batch.id, invalid_lines)
        if self.reports:
            self._write_keys_and_results(batch, priced)
        else:
            first_occurrences = get_first_occurrences(
                records, batch.order, ["source", *GROUP_KEYS], self.rules
            )
            self.audience.add(batch.id, batch.job, first_occurrences)
        staged.write(
            aggregate_hourly(priced, "source").withColumn("job", lit(batch.job))
        )

    def _write_keys_and_results(self, batch: Batch, records: DataFrame) -> None:
        # Duplicate lines differ only by `row_no`, so it must stay stable across task retries.
        records = materialize(
            records.withColumn("row_no", monotonically_increasing_id())
        )
        sources = batch.sources or [
            row[0] for row in records.select("source").distinct().collect()
        ]
        order = [*batch.order, "line", "row_no"]
        passthrough_cols = ["row_no", "source", *GROUP_KEYS]
        with cached(
            get_first_occurrences(records, order, passthrough_cols, self.rules)
        ) as first_occurrences:
            self.audience.add(batch.id, batch.job, first_occurrences.drop("row_no"))
            new_keys = self.audience.read_batch(batch.id).hint("merge")
            new_occurrences = deduplicate_by_row_key(first_occurrences).join(
                new_keys, "row_key", "semi"
            )
            table = build_log_table(
                flag_first_occurrences(records, new_occurrences, ["row_no"]), "source"
            )
            for name, sql in self.reports.items():
                self.store.results(name).append(
                    batch.id, run_sql_per_source(table, sql, sources)
                )

    def _empty_result(self, report_name: str) -> DataFrame:
        table = create_empty_df(
            self.store.spark, f"source string, {to_ddl(LOG_TABLE_SCHEMA)}"
        )
        return run_sql_per_source(table, self.reports[report_name], [])
