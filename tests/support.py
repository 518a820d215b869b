"""Helpers for building synthetic test data and comparing results."""

import io
import math
from collections import defaultdict
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from adtally import limits
from adtally.operators.records import from_columns
from adtally.schema import LOG_FIELDS
from adtally.sources.tables import SCHEMAS, get_table_path

# Force small test tables to use the same query plans as large tables.
LARGE_SCALE_CONFIG = {
    limits.BROADCAST_BYTES: "0",
    limits.ROWS_PER_TASK: "10",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}

# A billed, won and effective impression. Like all records built here, it is synthetic.
_BASE_RECORD = dict.fromkeys(LOG_FIELDS, "x") | {
    "sessionid": "s1",
    "advertisersid": "7",
    "adorderid": "200001",
    "adcreativeid": "200001",
    "adplatformproviderid": "100000",
    "requestmode": "2",
    "requestdate": "2024-04-03 13:45:00",
    "uuid": "u1",
    "iseffective": "1",
    "isbilling": "1",
    "isbid": "1",
    "bidprice": "600",
    "winprice": "500",
    "iswin": "1",
    "cnywinprice": "500",
}


def make_record(**overrides: str | None) -> dict[str, str | None]:
    assert overrides.keys() <= _BASE_RECORD.keys()
    return _BASE_RECORD | overrides


def line(**overrides: str) -> str:
    return ",".join(make_record(**overrides).values())


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    columns = [column.split() for column in schema.split(",")]
    arrow_schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
    row_dicts = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def frame(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema))


def make_archive_rows(records: Iterable[dict]) -> list[tuple]:
    return [
        (record_id, *record.values()) for record_id, record in enumerate(records, 1)
    ]


def make_archive_df(spark: SparkSession, records: Iterable[dict]) -> DataFrame:
    """Build a DataFrame of parsed records, with IDs assigned in input order starting at 1."""
    return from_columns(frame(spark, make_archive_rows(records), SCHEMAS["ad_records"]))


def make_lines_df(spark: SparkSession, lines: Iterable[str | None]) -> DataFrame:
    """Build a DataFrame of log lines from a single file, with zero-based line numbers."""
    rows = [("a.log", line_number, text) for line_number, text in enumerate(lines)]
    return frame(spark, rows, SCHEMAS["log_lines"])


def make_message(
    offset: int, text: str | None, arrived_at: str = "2024-04-03 13:45:05"
) -> tuple:
    return ("main", 0, offset, parse_utc(arrived_at), None, text)


def write_log(path: Path, *lines: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{text}\n" for text in lines), encoding="utf-8")


def write_part(table_dir: Path, table_name: str, rows: Iterable[Sequence]) -> None:
    """Write the rows to a new Parquet part file in the table directory."""
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    pq.write_table(
        make_arrow_table(rows, SCHEMAS[table_name]),
        table_dir / f"part-{part_number}.parquet",
    )


def write_tables(data_dir: Path, parts: int = 1, **tables: Sequence[Sequence]) -> str:
    """Write each table's rows round-robin across `parts` files. Omitted tables are written empty."""
    for name in SCHEMAS:
        for part in range(parts):
            write_part(
                data_dir / f"{name}.parquet", name, tables.get(name, [])[part::parts]
            )
    return str(data_dir)


def query_tables(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(get_table_path(data_dir, name))
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def collect_sorted_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order, with timestamps as naive UTC."""
    table = _to_normalized_arrow(data)
    rows = zip(*(column.to_pylist() for column in table.columns))
    float_mask = [pa.types.is_floating(field.type) for field in table.schema]
    return sorted(rows, key=lambda row: _sort_key(row, float_mask))


def group_by_key(pairs: Iterable[Sequence]) -> dict[object, list]:
    """Group values by key, preserving input order."""
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and float rounding."""
    actual = _to_normalized_arrow(actual)
    expected = _to_normalized_arrow(expected)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        collect_sorted_tuples(actual), collect_sorted_tuples(expected)
    ):
        assert all(
            map(_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def get_query_plan(df: DataFrame, mode: str = "formatted") -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Map each file under `directory` to its modification time in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def _to_normalized_arrow(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    for index, field in enumerate(table.schema):
        if pa.types.is_timestamp(field.type):
            table = table.set_column(
                index, field.name, table[index].cast(pa.timestamp("us"))
            )
    return table


def _get_column_types(table: pa.Table) -> list[tuple]:
    return [
        (field.name, getattr(field.type, "value_type", field.type))
        for field in table.schema
    ]


def _sort_key(row: tuple, float_mask: Sequence[bool]) -> tuple:
    """Build a nulls-last sort key. Floats only break ties, as rounding depends on summation order."""
    exact_keys = [
        (value is None, value)
        for value, is_float in zip(row, float_mask)
        if not is_float
    ]
    return exact_keys, [
        f"{value or 0:.6e}" for value, is_float in zip(row, float_mask) if is_float
    ]


def _close(ours: object, theirs: object) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        both_nan = math.isnan(ours) and math.isnan(theirs)
        return both_nan or math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-12)
    return ours == theirs
