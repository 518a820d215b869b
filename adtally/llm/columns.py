"""Column expressions and DataFrame helpers shared by the corpus operators. All run in the JVM."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    array_remove,
    coalesce,
    col,
    concat,
    count,
    greatest,
    lit,
    sha2,
    shiftrightunsigned,
    size,
    split,
    struct,
    substring,
    transform,
    unhex,
    zip_with,
)

from adtally.operators.joins import lookup_join
from adtally.session import materialize, make_work_path


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by the empty string."""
    return coalesce(col("text"), lit(""))


def split_words(text: Column) -> Column:
    """Split `text` on ASCII whitespace, dropping empty tokens."""
    return array_remove(split(text, r"[\x20\x09-\x0D]+"), "")


def text_key() -> Column:
    """Return a 16-byte hash of a document's text."""
    return _digest(text_or_empty())


def row_key() -> Column:
    """Return a 16-byte hash of a document's id and text. Ids alone may be duplicated or null."""
    doc_id = coalesce(col("doc_id").cast("string"), lit(""))
    return _digest(concat(doc_id, lit(":"), text_or_empty()))


def row_struct() -> Column:
    """Pack all columns into a `row` struct to avoid name collisions with intermediate columns."""
    return struct("*").alias("row")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` uses it inside a loop."""
    return transform(array(value), lambda x: body(x))[0]


def array_sum(numbers: Column, data_type: str = "long") -> Column:
    """Return the sum of a numeric array."""
    return aggregate(numbers, lit(0).cast(data_type), lambda acc, x: acc + x)


def text_outside_spans(tokens: Column, spans: Column) -> Column:
    """Return the text segments before, between and after `spans` in the string array `tokens`.

    Spans must be ascending in both `start` and `end`, so they cannot be nested.
    """

    def extract_gaps(bound_tokens: Column) -> Column:
        def join_slice(start: Column, end: Column) -> Column:
            return array_join(
                F.slice(bound_tokens, start + 1, greatest(end - start, lit(0))), ""
            )

        starts = array_prepend(spans["end"].cast("array<int>"), 0)
        ends = array_append(spans["start"].cast("array<int>"), size(bound_tokens))
        return zip_with(starts, ends, join_slice)

    return let(tokens, extract_gaps)


def hash_to_unit_interval(hash_col: Column) -> Column:
    """Map a 64-bit hash to a number in [0, 1)."""
    return shiftrightunsigned(hash_col, 11) / 2.0**53


def sample_per_group(
    df: DataFrame, group_col: str, hash_col: Column, sample_size: int
) -> DataFrame:
    """Sample about `sample_size` rows per group by hash, keeping smaller groups in full.

    Ranking the sample afterwards shuffles only a few rows per group, however large the group is.
    """
    df = materialize(df)
    group_sizes_df = df.groupBy(group_col).agg(count("*").alias("_size"))
    joined_df = lookup_join(df, group_sizes_df, [group_col])
    return joined_df.filter(
        hash_to_unit_interval(hash_col) * col("_size") < sample_size
    ).drop("_size")


def materialize_to_storage(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to the shared work directory as compressed, columnar Parquet and read it back."""
    path = make_work_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _digest(text: Column) -> Column:
    return unhex(substring(sha2(text, 256), 1, 32))
