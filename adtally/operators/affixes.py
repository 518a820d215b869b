"""Prefix and suffix matching of strings against another table."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, explode, left, length, lit, right

from adtally.operators.joins import lookup_join
from adtally.session import materialize


def starting_with(texts: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return the distinct `texts` that start with any of `prefixes`. Each input has one column."""
    return match_prefixes(texts, prefixes).drop("affix").distinct()


def match_prefixes(texts: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Pair each of `texts` with every matching prefix, returned in the `affix` column."""
    return _join_on_affix(texts, prefixes, left)


def ending_with(texts: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Return the distinct `texts` that end with any of `suffixes`. Each input has one column."""
    return _join_on_affix(texts, suffixes, right).drop("affix").distinct()


def _join_on_affix(
    texts: DataFrame, affixes: DataFrame, extract_affix: Callable[[str, str], Column]
) -> DataFrame:
    """Match affixes with an equi-join by truncating each text to the few distinct affix lengths."""
    (text_col,) = texts.columns
    affixes = materialize(
        affixes.toDF("affix").distinct().withColumn("found", lit(True))
    )
    lengths = affixes.agg(collect_set(length("affix"))).first()[0]
    candidates = (
        texts.withColumn("length", explode(lit(lengths).cast("array<int>")))
        .filter(col("length") <= length(text_col))
        .select(text_col, extract_affix(text_col, "length").alias("affix"))
    )
    return (
        lookup_join(candidates, affixes, ["affix"])
        .filter("found")
        .select(text_col, "affix")
    )
