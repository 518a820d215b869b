"""First-occurrence detection for each pair of ad and device."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, xxhash64

from adtally.functions.keys import (
    audience_id,
    explode_audience_keys,
    event_key,
    event_kind,
)
from adtally.operators.ranking import Order, first_rows
from adtally.operators.records import filter_without_pushdown
from adtally.rules import STANDARD_RULES, ParsingRules
from adtally.schema import NEW_AUDIENCE_FLAGS


def log_order(*tie_breakers: str) -> Order:
    """Return the sort keys that order records by time, with undated records last.

    A deterministic order ensures that every retry credits the same record.
    """
    return [col("requestdate") == "", "requestdate", "sessionid", *tie_breakers]


def get_first_occurrences(
    records: DataFrame,
    order: Order,
    carry: Sequence[str],
    rules: ParsingRules = STANDARD_RULES,
) -> DataFrame:
    """Return one row per `kind` and `row_key`, with the `carry` columns of its first record.

    The `position` column holds that record's sort key under `order`.
    """
    position = struct(*order).alias("position")
    if rules.audience_by_event:
        events = filter_without_pushdown(records, event_kind().isNotNull())
        key_cols = event_kind().alias("kind"), event_key().alias("row_key")
        return _get_first_per_key(events.select(*key_cols, position, *carry), "row_key")
    # A record's two keys share the same first record, so one shuffle covers both.
    keyed = records.select(audience_id().alias("audience"), position, *carry)
    return _get_first_per_key(keyed, "audience").select(
        explode_audience_keys(col("audience")), "position", *carry
    )


def deduplicate_by_row_key(occurrences: DataFrame) -> DataFrame:
    """Keep the first occurrence of each `row_key`.

    One ad's impression key can collide with another ad's click key.
    """
    return first_rows(occurrences.repartition("row_key"), ["row_key"], ["position"])


def drop_known_keys(occurrences: DataFrame, known_keys: DataFrame) -> DataFrame:
    """Return the occurrences whose `row_key` is not in `known_keys`.

    Known keys grow without bound and compress well, so Spark underestimates their size. The
    sort-merge join hint prevents them from being broadcast.
    """
    return occurrences.join(
        known_keys.select("row_key").hint("merge"), "row_key", "anti"
    )


def kind_indicator(kind: str) -> Column:
    """Return a column that is 1 for occurrences of the given kind and 0 otherwise."""
    return (col("kind") == kind).cast("int")


def flag_first_occurrences(
    records: DataFrame, new_occurrences: DataFrame, id_cols: Sequence[str]
) -> DataFrame:
    """Add the two new-audience flags, which are 1 on the records that `new_sightings` name.

    They are joined back by `row_id`, which identifies a record, so a hot key's records stay spread
    out. Catalyst removes the join from plans that do not use the flags.
    """
    flags = new_occurrences.groupBy(*id_cols).agg(
        *(
            F.max(kind_indicator(kind)).alias(flag)
            for kind, flag in NEW_AUDIENCE_FLAGS.items()
        )
    )
    return records.join(flags, list(id_cols), "left").fillna(
        0, list(NEW_AUDIENCE_FLAGS.values())
    )


def _get_first_per_key(df: DataFrame, key_col: str) -> DataFrame:
    # Sort by hash first: Spark sorts fastest when the first eight bytes differ, and all keys of an
    # ad share a prefix.
    return first_rows(df, [xxhash64(key_col), key_col], ["position"])
