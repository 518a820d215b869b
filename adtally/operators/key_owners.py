"""Matching of audience keys to the ads and devices they belong to.

Keys added by a job are stored with their ad, so the remainder of the key is the uuid. Legacy keys
are just concatenated ids. They are parsed against every matching prefix of a known ad, and are left
in place if the result is ambiguous.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import length, lit, substr

from adtally.functions.keys import (
    explode_ad_prefixes,
    audience_id,
    explode_audience_keys,
    extract_key_uuid,
)
from adtally.operators.affixes import ending_with, match_prefixes, starting_with
from adtally.operators.first_seen import drop_known_keys
from adtally.operators.joins import lookup_join
from adtally.schema import AD_KEYS
from adtally.session import materialize

# A uuid at least this long will not match a key's suffix by coincidence.
MIN_UNAMBIGUOUS_UUID_LENGTH = 12

_COMPLETE_AD_CONDITION = " AND ".join(f"{name} != ''" for name in AD_KEYS)


def find_keys_for_ads(keys: DataFrame, ads: DataFrame) -> DataFrame:
    """Return the `row_key` of all `keys` that could belong to any of `ads`.

    An ad with an empty id would prefix-match the keys of many other ads. It therefore matches only
    the keys stored with it and the keys built from its ids and an accompanying `uuid` in `ads`.
    """
    if "uuid" not in ads.columns:
        ads = ads.withColumn("uuid", lit(""))
    incomplete_ads = materialize(
        ads.filter(f"NOT ({_COMPLETE_AD_CONDITION})")
        .select(*AD_KEYS, "uuid")
        .distinct()
    )
    derived_keys = incomplete_ads.select(explode_audience_keys(audience_id())).select(
        "row_key"
    )
    stored_keys = _filter_listed_keys(keys, incomplete_ads.select(*AD_KEYS))
    return _match_complete_ads(keys, ads).union(derived_keys).union(stored_keys)


def keys_of_devices(keys: DataFrame, devices: DataFrame, ads: DataFrame) -> DataFrame:
    """Return the `row_key` of `keys` that belong to a `uuid` in `devices`, given the known `ads`.

    A key that matches a known ad with an empty uuid belongs to no device.
    """
    candidates = materialize(_get_candidate_uuids(keys, ads))
    matched_keys = _filter_listed_keys(candidates, devices).union(
        _match_long_uuids(keys, devices)
    )
    return drop_known_keys(matched_keys, candidates.filter("uuid = ''"))


def keys_of_other_devices(
    keys: DataFrame, devices: DataFrame, ads: DataFrame
) -> DataFrame:
    """Return the `row_key` of `keys` matching neither `devices` nor a known ad without a uuid."""
    candidates = materialize(_get_candidate_uuids(keys, ads))
    unknown_ad_keys = drop_known_keys(
        _filter_legacy_keys(keys), _match_complete_ads(keys, ads)
    )
    matched_keys = (
        _filter_listed_keys(candidates, devices)
        .union(candidates.filter("uuid = ''").select("row_key"))
        .union(_match_long_uuids(keys, devices))
        .union(ending_with(unknown_ad_keys, devices))
    )
    return drop_known_keys(keys.select("row_key"), matched_keys)


def _filter_legacy_keys(keys: DataFrame) -> DataFrame:
    return keys.filter(extract_key_uuid().isNull()).select("row_key")


def _get_candidate_uuids(keys: DataFrame, ads: DataFrame) -> DataFrame:
    """Pair each `row_key` with every candidate `uuid`."""
    exact_uuids = keys.select("row_key", extract_key_uuid().alias("uuid")).dropna()
    prefix_matches = match_prefixes(
        _filter_legacy_keys(keys),
        ads.select(*AD_KEYS).distinct().select(explode_ad_prefixes()),
    )
    return exact_uuids.union(
        prefix_matches.select("row_key", substr("row_key", length("affix") + 1))
    )


def _match_complete_ads(keys: DataFrame, ads: DataFrame) -> DataFrame:
    prefixes = (
        ads.filter(_COMPLETE_AD_CONDITION)
        .select(*AD_KEYS)
        .distinct()
        .select(explode_ad_prefixes())
    )
    return starting_with(keys.select("row_key"), prefixes)


def _match_long_uuids(keys: DataFrame, devices: DataFrame) -> DataFrame:
    return ending_with(
        _filter_legacy_keys(keys),
        devices.filter(length("uuid") >= MIN_UNAMBIGUOUS_UUID_LENGTH),
    )


def _filter_listed_keys(keys: DataFrame, lookup: DataFrame) -> DataFrame:
    flagged = lookup.distinct().withColumn("listed", lit(True))
    return lookup_join(keys, flagged, lookup.columns).filter("listed").select("row_key")
