"""Parsing and validation of raw log lines, with a reject reason for each invalid line."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    length,
    lit,
    rtrim,
    size,
    split,
    substring_index,
    when,
)

from adtally.functions.times import report_day, report_hour
from adtally.operators.records import from_tokens, filter_without_pushdown, token_fields
from adtally.rules import (
    FIRST_EXCHANGE_ID,
    LAST_UNBILLED_ID,
    STANDARD_RULES,
    ParsingRules,
)
from adtally.schema import GROUP_KEYS, LOG_FIELDS, MEASURES
from adtally.session import cached

FIELD_COUNT = len(LOG_FIELDS)
REJECT_REASONS = ("short", "short_45", "bad_int", "bad_date", "bad_price")

_REPORT_COLUMNS = (
    "field_count",
    "reason",
    "sessionid",
    "requestdate",
    "uuid",
    *GROUP_KEYS,
    *MEASURES,
)


def tokenize(lines: DataFrame, rules: ParsingRules = STANDARD_RULES) -> DataFrame:
    """Split the `line` column into untrimmed `tokens` and add their `field_count`."""
    return lines.select("*", _tokens(rules)).withColumn("field_count", size("tokens"))


def validate_lines(
    lines: DataFrame,
    rules: ParsingRules = STANDARD_RULES,
    fields: Iterable[str] = LOG_FIELDS,
) -> DataFrame:
    """Parse the `line` column into a record and add `reason`: its first failed check, or null.

    Invalid lines are not dropped and do not raise errors. Other columns of `lines` are preserved.
    """
    return from_tokens(tokenize(lines, rules), fields).withColumn(
        "reason", first_fault(rules)
    )


def filter_valid_lines(validated: DataFrame) -> DataFrame:
    """Return the lines that passed validation."""
    return filter_without_pushdown(validated, "reason IS NULL")


def filter_invalid_lines(validated: DataFrame, *source_cols: str) -> DataFrame:
    """Return the rejected lines, unchanged, with the columns that identify their source."""
    return filter_without_pushdown(validated, "reason IS NOT NULL").select(
        *source_cols, "line", "field_count", "reason"
    )


@contextmanager
def checked_once(
    lines: DataFrame,
    rules: ParsingRules = STANDARD_RULES,
    fields: Iterable[str] = (),
    keep_lines: bool = False,
) -> Iterator[DataFrame]:
    """Validate and cache the lines so that several outputs share a single scan of the input.

    Only the columns needed by the hourly report and any additional `fields` are cached. The raw
    text of valid lines is dropped unless `keep_lines` is set. Their raw session and ad ids remain
    in `logged_ids`, which sorts lines of different ads in the same order as their full text.
    """
    names = [
        name for name in (*lines.columns, *_REPORT_COLUMNS, *fields) if name != "line"
    ]
    line = col("line") if keep_lines else when(col("reason").isNotNull(), col("line"))
    logged_ids = concat(substring_index("line", ",", 4), lit(","))
    columns = [
        *dict.fromkeys(names),
        line.alias("line"),
        logged_ids.alias("logged_ids"),
    ]
    with cached(validate_lines(lines, rules, names).select(columns)) as validated:
        yield validated


def with_all_fields(records: DataFrame) -> DataFrame:
    """Parse the fields missing from `records` out of `line`. Unused ones are pruned from plans."""
    existing_cols = set(records.columns)
    missing_fields = {
        name: field
        for name, field in token_fields().items()
        if name not in existing_cols
    }
    return records.withColumn("tokens", split("line", ",")).withColumns(missing_fields)


@cache
def first_fault(rules: ParsingRules) -> Column:
    """Return a record's first reject reason, or null if it is valid. Requires `field_count`."""
    field_count = col("field_count")
    invalid_mode = col("mode").isNull() & (col("requestmode") != "")
    invalid_provider = col("provider").isNull() & (col("adplatformproviderid") != "")
    reason = (
        when(field_count == FIELD_COUNT - 1, "short_45")
        .when(field_count < FIELD_COUNT, "short")
        .when(invalid_mode | invalid_provider, "bad_int")
        .when(_has_bad_date(rules), "bad_date")
        .when(_billing_is_undecidable(), "bad_int")
    )
    if rules.accept_unreadable_prices:
        return reason
    return reason.when(col("billable") & col("win_price").isNull(), "bad_price")


@cache
def _tokens(rules: ParsingRules) -> Column:
    line = text = col("line")
    if not rules.count_empty_last_fields:
        text = when(line.endswith(","), rtrim(line, lit(","))).otherwise(line)
    tokens = when(text != "", split(text, ",")).otherwise(array())
    # Wrapping the split in a generator stops Catalyst from inlining it into downstream filters.
    return explode(array(tokens)).alias("tokens")


def _has_bad_date(rules: ParsingRules) -> Column:
    if rules.accept_garbled_dates:
        return length("stamp") < len("yyyyMMddHH")
    invalid_datetime = (
        report_day(col("reqdate")).isNull() | report_hour(col("reqhour")).isNull()
    )
    return col("stamp").isNotNull() & invalid_datetime


def _billing_is_undecidable() -> Column:
    """Check for unparseable ad ids, which only matter when billing depends on them."""
    order = col("order_no")
    creative = col("creative_no")
    has_ad_ids = (col("adorderid") != "") & (col("adcreativeid") != "")
    invalid_ids = order.isNull() | ((order > LAST_UNBILLED_ID) & creative.isNull())
    return (col("provider") >= FIRST_EXCHANGE_ID) & has_ad_ids & invalid_ids
