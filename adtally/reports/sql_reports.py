"""SQL reports over the `adloginfo` view of the 58-column log table."""

import logging
import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from adtally.operators.lines import with_all_fields
from adtally.schema import (
    GROUP_KEYS,
    LOG_FIELDS,
    LOG_TABLE_SCHEMA,
    MEASURES,
    require_schema,
)
from adtally.session import materialize
from adtally.stores.files import scratch_path
from adtally.stores.plain import write_table

logger = logging.getLogger(__name__)

LOG_VIEW = "adloginfo"
# Reserved column holding a stored result's source file or minute. Reports must not use this name.
REPORT_SOURCE = "report_source"

_SUM_EXPRESSIONS = [f"sum({name}) AS {name}sum" for name in MEASURES]
DOCUMENTS_SQL = (
    f"SELECT {', '.join([*GROUP_KEYS, *_SUM_EXPRESSIONS])} FROM {LOG_VIEW} GROUP BY ALL"
)

# Planning time exceeds execution time when a plan has many more union branches than this.
BRANCHES_PER_PLAN = 32
MAX_CONCURRENT_PLANS = 8

# Existing report SQL calls the longitude `long`, while the tables use `lng`. Both are accepted.
_VIEW_COLUMN_ALIASES = {"lng": "long"}
_REPORT_NAME_PATTERN = re.compile(r"[A-Za-z][A-Za-z0-9_-]*")
# `*` may select every field, and the raw line is the tiebreaker for first occurrences.
_NEEDS_FULL_LINES_PATTERN = re.compile(
    r"(?<!count\()\*|\bnew(click)?audience\b", re.IGNORECASE
)
_PER_SOURCE_SQL = """
    SELECT sources.report_source, report.*
    FROM {sources} AS sources
    JOIN LATERAL (
        WITH {view} AS (
            SELECT * EXCEPT (source) FROM {table} AS log WHERE log.source = sources.report_source
        )
        SELECT * FROM (
            {report}
        )
    ) AS report
"""


class ReportSet(Mapping[str, str]):
    """Registry of SQL reports, keyed by name."""

    def __init__(self, reports: Mapping[str, str] | None = None):
        self._reports: dict[str, str] = {}
        for name, sql in (reports or {}).items():
            self.register(name, sql)

    def __getitem__(self, name: str) -> str:
        return self._reports[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._reports)

    def __len__(self) -> int:
        return len(self._reports)

    def register(self, name: str, sql: str) -> None:
        """Register a report. Its name is also used for its output folder."""
        if not _REPORT_NAME_PATTERN.fullmatch(name):
            raise ValueError(
                f"a report name must match {_REPORT_NAME_PATTERN.pattern}, not {name!r}"
            )
        if name in self._reports:
            raise ValueError(f"a report named {name} is registered already")
        self._reports[name] = sql.strip().removesuffix(";")

    def named_fields(self) -> list[str]:
        """Return the log fields referenced by any report, which are the ones worth caching."""
        tokens = _extract_sql_tokens(" ".join(self.values()))
        return [
            name
            for name in LOG_FIELDS
            if {name, _VIEW_COLUMN_ALIASES.get(name)} & tokens
        ]

    def wants_whole_lines(self) -> bool:
        """Return whether to cache the raw lines too. This heuristic only affects performance."""
        return any(_NEEDS_FULL_LINES_PATTERN.search(sql) for sql in self.values())


def build_log_table(flagged_df: DataFrame, *source_columns: str) -> DataFrame:
    """The 58 columns of records that carry their new-audience flags, after the `origin` columns."""
    log_df = with_all_fields(flagged_df).select(
        *source_columns, *LOG_TABLE_SCHEMA.names
    )
    require_schema(log_df.drop(*source_columns), LOG_TABLE_SCHEMA)
    return log_df


def run_sql(log_df: DataFrame, sql: str) -> DataFrame:
    """Run a SQL report against a log table."""
    with _temp_view(_select_view_columns(sql, log_df), LOG_VIEW):
        return log_df.sparkSession.sql(sql)


def run_sql_per_source(
    log_df: DataFrame, sql: str, sources: Sequence[str]
) -> DataFrame:
    """Run a SQL report separately for each source, with the source name as the first column.

    A lateral subquery produces a single plan with the source as an extra key. Queries that Spark
    cannot decorrelate, such as rollups, fall back to one union branch per source.
    """
    if not sources:
        return _build_source_branch(log_df, sql, "").limit(0)
    if len(sources) == 1:
        return _build_source_branch(log_df, sql, sources[0])
    try:
        return _run_as_lateral_join(log_df, sql, sources)
    except AnalysisException as error:
        logger.info("planning the report once per source: %s", error.getCondition())
        return _run_in_branches(log_df, sql, sources)


def _build_source_branch(log_df: DataFrame, sql: str, source: str) -> DataFrame:
    result_df = run_sql(log_df.filter(col("source") == source), sql)
    column_names = [REPORT_SOURCE, *map(str.lower, result_df.columns)]
    if len(set(column_names)) < len(column_names):
        raise ValueError(
            f"a report's columns must differ from each other and from {REPORT_SOURCE}"
        )
    return result_df.select(lit(source).alias(REPORT_SOURCE), "*")


def _run_in_branches(log_df: DataFrame, sql: str, sources: Sequence[str]) -> DataFrame:
    """Union one query per source, partitioning the table first so each reads only its own rows."""
    with scratch_path(log_df.sparkSession) as path:
        partitioned_df = write_table(
            log_df.withColumn("part", xxhash64("source")), path, "part"
        )
        branches = [
            _build_source_branch(
                partitioned_df.filter(col("part") == xxhash64(lit(source))), sql, source
            )
            for source in sources
        ]
        plans = [
            reduce(DataFrame.union, branches[start : start + BRANCHES_PER_PLAN])
            for start in range(0, len(branches), BRANCHES_PER_PLAN)
        ]
        with ThreadPoolExecutor(MAX_CONCURRENT_PLANS) as pool:
            return reduce(DataFrame.union, pool.map(materialize, plans))


def _run_as_lateral_join(
    log_df: DataFrame, sql: str, sources: Sequence[str]
) -> DataFrame:
    spark = log_df.sparkSession
    sources_df = spark.tvf.explode(lit(list(sources))).toDF(REPORT_SOURCE)
    with _temp_view(
        _select_view_columns(sql, log_df, "source")
    ) as table_view, _temp_view(sources_df) as sources_view:
        views = {"table": table_view, "sources": sources_view, "view": LOG_VIEW}
        return spark.sql(_PER_SOURCE_SQL.format(report=sql, **views))


def _extract_sql_tokens(sql: str) -> set[str]:
    return set(re.findall(r"\w+", sql.lower()))


def _select_view_columns(
    sql: str, log_df: DataFrame, *source_columns: str
) -> DataFrame:
    """Select the view's columns, then any aliased ones that `sql` references by original name."""
    select_exprs = (
        f"{name} AS {_VIEW_COLUMN_ALIASES.get(name, name)}"
        for name in LOG_TABLE_SCHEMA.names
    )
    return log_df.selectExpr(
        *source_columns,
        *select_exprs,
        *(_VIEW_COLUMN_ALIASES.keys() & _extract_sql_tokens(sql)),
    )


@contextmanager
def _temp_view(rows: DataFrame, name: str | None = None) -> Iterator[str]:
    name = name or f"adtally_{uuid.uuid4().hex}"
    rows.createOrReplaceTempView(name)
    try:
        yield name
    finally:
        rows.sparkSession.catalog.dropTempView(name)
