"""Keys that identify an ad's audience and a log record."""

from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    explode,
    inline,
    length,
    lit,
    sha2,
    struct,
    substr,
    unhex,
    when,
)

from adtally.schema import AD_KEYS, LOG_FIELDS

# Audience state key prefixes, by audience kind.
KEY_PREFIXES = {"show": "ASS", "click": "ASSClick"}


def audience_id() -> Column:
    """Concatenate the ad keys and uuid without delimiters, for compatibility with stored state."""
    return concat(*AD_KEYS, "uuid")


def audience_key(kind: str, audience: Column) -> Column:
    """Build the state key for the given kind and audience id."""
    return concat(lit(KEY_PREFIXES[kind]), audience)


def explode_audience_keys(audience: Column) -> Column:
    """Explode an audience id into its show and click keys, as columns `kind` and `row_key`."""
    keys = [
        struct(lit(kind).alias("kind"), audience_key(kind, audience).alias("row_key"))
        for kind in KEY_PREFIXES
    ]
    return inline(array(keys))


def event_kind() -> Column:
    """Return "show" or "click" for an audience event, and null for any other record."""
    is_show = col("independentaudience")
    is_click = col("independentaudienceclickaudience")
    return when(is_show == 1, "show").when(is_click == 1, "click")


def event_key() -> Column:
    """Build the comma-delimited key that the corrected rules use for an audience show or click."""
    return concat_ws(",", event_kind(), *AD_KEYS, "uuid")


def explode_ad_prefixes() -> Column:
    """Explode an ad into all of its possible key prefixes under both rule sets."""
    undelimited_prefixes = [
        audience_key(kind, concat(*AD_KEYS)) for kind in KEY_PREFIXES
    ]
    delimited_prefixes = [
        concat_ws(",", lit(kind), *AD_KEYS, lit("")) for kind in KEY_PREFIXES
    ]
    return explode(array(*undelimited_prefixes, *delimited_prefixes))


def extract_key_uuid() -> Column:
    """Extract the uuid from `row_key`; null unless the row has the matching `kind` and ad keys."""
    key, kind = col("row_key"), col("kind")
    kind_prefix = when(kind == "show", KEY_PREFIXES["show"]).when(
        kind == "click", KEY_PREFIXES["click"]
    )
    delimited_prefix = concat(*(concat(name, lit(",")) for name in ("kind", *AD_KEYS)))
    prefix = when(key.startswith(kind_prefix), concat(kind_prefix, *AD_KEYS)).otherwise(
        delimited_prefix
    )
    return when(key.startswith(prefix), substr(key, length(prefix) + 1))


@cache
def record_digest() -> Column:
    """Return a record's SHA-256. Assumes it was parsed from a line, so no field contains commas."""
    return unhex(sha2(concat_ws(",", *LOG_FIELDS), 256))
