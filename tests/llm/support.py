"""Helpers for building small test corpora. All text is synthetic."""

import hashlib
from collections import Counter
from collections.abc import Iterable, Sequence
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ÉTÉ Été İ ß 😀\x00\x1f two",
    "42 ... !",
]
# Intermediate and output column names used by the operators, for testing name collisions.
_CONFLICTING_COLUMNS = (
    "key row count offset spans found bucket prefix hash rate copies kept length n_words words "
    "fingerprint component_id contaminated shard quality domain rank rules text_id term draw"
).split()
_SYLLABLES = {
    "en": ("the of and to a in is that", "th er on an re he in ed nd ha at ing"),
    "de": (
        "der die und in den von zu das",
        "sch ein ung ver lich keit ü ach pf tz ge ß",
    ),
    "fr": ("de la le et les des en un", "eau oi que é ment ier aux ç tre ou elle è"),
}


def generate_prose(n_words: int, seed: int, lang: str = "en") -> str:
    """Generate text resembling `lang`: about a third stop words, the rest built from syllables."""
    rng = Random(f"{lang}{seed}")
    stop_words, syllables = map(str.split, _SYLLABLES[lang])
    return " ".join(
        (
            rng.choice(stop_words)
            if rng.random() < 0.35
            else "".join(rng.choices(syllables, k=rng.randint(1, 3)))
        )
        for _ in range(n_words)
    )


def with_doc_ids(texts: Iterable[str | None], start_id: int = 0) -> list[tuple]:
    """Return (doc_id, text) rows with sequential IDs starting at `start_id`."""
    return list(enumerate(texts, start_id))


def with_edge_case_rows(rows: list[tuple]) -> list[tuple]:
    """Append edge-case texts, a duplicate of the first row, a row reusing its ID, and a null ID."""
    return [
        *rows,
        *with_doc_ids(EDGE_CASE_TEXTS, 9000),
        rows[0],
        (rows[0][0], "same id"),
        (None, "no id"),
    ]


def documents(
    spark: SparkSession, rows: Sequence[tuple], clashing: bool = False
) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text) or (doc_id, text, lang) rows.

    If `clashing` is set, add columns with conflicting names and a map column with a dotted name.
    """
    records = [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in rows]
    docs = spark.createDataFrame(
        pa.Table.from_pylist(records, DOCUMENTS_SCHEMA)
    ).repartition(3)
    if clashing:
        docs = docs.withColumns(dict.fromkeys(_CONFLICTING_COLUMNS, lit("extra")))
        docs = docs.withColumn("a.b", create_map(lit(1), lit(2)))
    return docs


def read_sample_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table without Spark."""
    rows = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def query_duckdb(data_dir: str, sql: str) -> list[tuple]:
    """Run `sql` in DuckDB against the sample documents and benchmark tables."""
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.register(table, pq.read_table(f"{data_dir}/{table}.parquet"))
        return connection.sql(sql).fetchall()


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Convert rows to a multiset for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
