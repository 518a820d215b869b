"""Recover records from lines with extra fields, which the reports misparse or truncate."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    get,
    lit,
    posexplode,
    sequence,
    substring_index,
    when,
    zeroifnull,
)

from adtally.functions.text import trimmed
from adtally.operators.lines import FIELD_COUNT, tokenize
from adtally.operators.records import from_tokens, filter_without_pushdown
from adtally.schema import LOG_FIELDS

_APP_NAME_INDEX = LOG_FIELDS.index("appname")
_FLAG_FIELDS = ("iseffective", "isbilling", "isbid", "iswin")


def repair_shifted_fields(lines_df: DataFrame) -> DataFrame:
    """Reparse lines with extra fields, allowing for unescaped commas in the app name.

    `commas` is the smallest shift at which all four flags are 0 or 1. Each reparsed record has a
    `status` of 'intact', 'repaired', or 'unclear' if no shift produces valid flags.
    """
    comma_count = col("commas")
    candidate_shifts = sequence(lit(0), col("field_count") - FIELD_COUNT)
    shift = zeroifnull(comma_count)
    repaired_tokens = concat(
        F.slice("tokens", 1, _APP_NAME_INDEX),
        array(array_join(F.slice("tokens", _APP_NAME_INDEX + 1, shift + 1), ",")),
        F.slice("tokens", _APP_NAME_INDEX + 2 + shift, FIELD_COUNT),
    )
    status = (
        when(comma_count == 0, "intact")
        .when(comma_count > 0, "repaired")
        .otherwise("unclear")
    )
    with_shift_df = _filter_lines_with_extra_fields(lines_df).withColumn(
        "commas", get(F.filter(candidate_shifts, _has_valid_flags_at_shift), 0)
    )
    return from_tokens(
        with_shift_df.withColumns({"status": status, "tokens": repaired_tokens})
    )


def split_concatenated_records(lines_df: DataFrame) -> DataFrame:
    """Extract records concatenated onto a line by a missing line break, starting at `part` 2.

    Each record's first field is merged with the previous record's last field, so its session id
    cannot be recovered. A part is kept only if it is complete and all four flags are 0 or 1.
    """
    stride = FIELD_COUNT - 1
    start_offsets = sequence(lit(0), col("field_count") - FIELD_COUNT, lit(stride))
    start = col("start")
    parts_df = (
        _filter_lines_with_extra_fields(lines_df)
        .select("*", posexplode(start_offsets).alias("earlier_parts", "start"))
        .filter(start > 0)
        .withColumn("part", col("earlier_parts") + 1)
        .withColumn("tokens", F.slice("tokens", start + 1, FIELD_COUNT))
    )
    return filter_without_pushdown(
        from_tokens(parts_df), _are_valid_flags(col(name) for name in _FLAG_FIELDS)
    )


def _filter_lines_with_extra_fields(lines_df: DataFrame) -> DataFrame:
    # Prefilter by comma count, which is much cheaper than splitting and excludes nearly all lines.
    has_extra_commas = substring_index("line", ",", FIELD_COUNT) != col("line")
    return tokenize(lines_df.filter(has_extra_commas)).filter(
        col("field_count") > FIELD_COUNT
    )


def _has_valid_flags_at_shift(shift: Column) -> Column:
    """Check whether all four flags are 0 or 1 when their positions are offset by `shift`."""
    return _are_valid_flags(
        trimmed(get("tokens", shift + LOG_FIELDS.index(name))) for name in _FLAG_FIELDS
    )


def _are_valid_flags(flags: Iterable[Column]) -> Column:
    return reduce(operator.and_, (flag.isin("0", "1") for flag in flags))
