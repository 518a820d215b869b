"""Derive typed values, event flags and monetary amounts from log records.

Records are rows with the 46 trimmed fields and the columns below. Catalyst prunes the columns that
a job does not use, so they are neither computed nor read from storage.

* `mode`, `provider`, `order_no`, `creative_no`: the integer fields, null if unparseable
* `bid_price`, `win_price`: the prices, null if unparseable
* `stamp`, `reqdate`, `reqhour`: the compact timestamp and its date and hour, not validated
* `epoch`, `day`: the epoch seconds and date, null unless the record has a valid timestamp
* `device_id`: the uuid, null for an anonymous record
* `isshow`, `isclick`, `istakebid`, `issuccessbid` and the two audience flags: 1 or 0
* `billable`, `cost`, and `payment` before margins

Building the expressions takes several hundred JVM calls, so they are cached.
"""

from collections.abc import Iterable, Mapping
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    get,
    greatest,
    lit,
    substring,
    when,
)

from adtally.functions.text import as_integer, as_number, trimmed
from adtally.functions.times import compact_timestamp, day_of, epoch_seconds
from adtally.rules import (
    CLICK_MODE,
    FIRST_EXCHANGE_ID,
    LAST_UNBILLED_ID,
    PRICE_UNIT,
    SHOW_MODE,
)
from adtally.schema import AD_KEYS, LOG_FIELDS

# Source fields required by the derived columns listed above.
_INTERPRETED_FIELDS = (
    *(*AD_KEYS, "adplatformproviderid", "requestmode", "requestdate", "uuid"),
    *("iseffective", "isbilling", "isbid", "bidprice", "winprice", "iswin"),
)


def from_columns(raw_df: DataFrame) -> DataFrame:
    """Parse records stored as 46 untrimmed, nullable columns. Other columns are preserved."""
    return with_derived_columns(raw_df.withColumns(_trimmed_columns()))


def from_tokens(df: DataFrame, fields: Iterable[str] = LOG_FIELDS) -> DataFrame:
    """Parse records from the `tokens` array. Missing fields are empty and extra ones are ignored.

    Pass only the required `fields` to avoid Catalyst analysis overhead for the rest.
    """
    required_fields = {*fields, *_INTERPRETED_FIELDS}
    columns = {
        name: field for name, field in token_fields().items() if name in required_fields
    }
    return with_derived_columns(df.withColumns(columns))


def with_derived_columns(df: DataFrame) -> DataFrame:
    """Add the typed and derived columns to a DataFrame with the 46 trimmed fields."""
    return df.withColumns(_parse_typed_columns()).withColumns(_build_derived_columns())


def filter_without_pushdown(records: DataFrame, condition: Column | str) -> DataFrame:
    """Filter records on derived columns while preventing predicate pushdown.

    `where` would be pushed below the projection, where it would trim and parse a field again for
    every reference to it. A generator is not pushed down, so each value is computed once, but for
    every row. `where` is therefore the better choice for a single, highly selective flag.
    """
    condition = expr(condition) if isinstance(condition, str) else condition
    return records.withColumn("_", explode(when(condition, array(lit(0))))).drop("_")


@cache
def token_fields() -> Mapping[str, Column]:
    """Map each field name to the expression that extracts it from the `tokens` array."""
    return {
        name: trimmed(get("tokens", position))
        for position, name in enumerate(LOG_FIELDS)
    }


@cache
def _trimmed_columns() -> dict[str, Column]:
    return {name: trimmed(col(name)) for name in LOG_FIELDS}


@cache
def _parse_typed_columns() -> dict[str, Column]:
    return {
        "mode": as_integer(col("requestmode")),
        "provider": as_integer(col("adplatformproviderid")),
        "order_no": as_integer(col("adorderid")),
        "creative_no": as_integer(col("adcreativeid")),
        "bid_price": as_number(col("bidprice")),
        "win_price": as_number(col("winprice")),
        "stamp": compact_timestamp(col("requestdate")),
        "epoch": epoch_seconds(col("requestdate")),
        "device_id": when(col("uuid") != "", col("uuid")),
    }


@cache
def _build_derived_columns() -> dict[str, Column]:
    is_effective = _is_flag_set("iseffective")
    is_exchange_event = (
        is_effective
        & _is_flag_set("isbilling")
        & (col("provider") >= FIRST_EXCHANGE_ID)
    )
    is_bid = is_exchange_event & _is_flag_set("isbid")
    is_billed_ad = (col("order_no") > LAST_UNBILLED_ID) & (
        col("creative_no") > LAST_UNBILLED_ID
    )
    is_billable = is_bid & is_billed_ad
    cost = coalesce(when(is_billable, col("win_price") / PRICE_UNIT), lit(0.0))
    # The audience flags compare the mode as a string, so `02` sets `isshow` but no audience flag.
    mode = col("mode")
    mode_text = col("requestmode")
    return {
        "isshow": _to_flag(is_effective & (mode == SHOW_MODE)),
        "isclick": _to_flag(is_effective & (mode == CLICK_MODE)),
        "istakebid": _to_flag(is_bid),
        "issuccessbid": _to_flag(is_exchange_event & _is_flag_set("iswin")),
        "independentaudience": _to_flag(is_effective & (mode_text == str(SHOW_MODE))),
        "independentaudienceclickaudience": _to_flag(
            is_effective & (mode_text == str(CLICK_MODE))
        ),
        "reqdate": substring("stamp", 1, 8),
        "reqhour": substring("stamp", 9, 2),
        "day": day_of(col("epoch")),
        "billable": coalesce(is_billable, lit(False)),
        "cost": cost,
        "payment": greatest(lit(0.0), cost),
    }


def _is_flag_set(field: str) -> Column:
    return col(field) == "1"


def _to_flag(condition: Column) -> Column:
    return when(condition, 1).otherwise(0)
