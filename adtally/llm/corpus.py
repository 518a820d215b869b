"""Read the tables in a corpus directory and fit the production settings from them."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from adtally.llm import mixing, quality
from adtally.operators.joins import lookup_join
from adtally.sources.tables import get_table_path

LOW_QUALITY = "low_quality"
# Target share of training tokens for each domain.
TARGET_MIX = mixing.Mix(
    {"en": 0.45, "de": 0.2, "fr": 0.2, "es": 0.15, LOW_QUALITY: 0.0}
)
# The empty tag and the ISO 639 codes for undetermined, multilingual and non-linguistic content.
_NO_LANGUAGE = ["", "und", "mul", "zxx"]


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `pages`, `benchmark` or `labels` table."""
    return spark.read.parquet(get_table_path(data_dir, name))


def build_language_references(
    docs: DataFrame, labels: DataFrame
) -> list[quality.LanguageReference]:
    """Fit each language's reference on its documents labelled good, falling back to all of them.

    Unlabelled text may be low quality, so when labelled references exist, a fallback reference
    applies only to its own language. Unlabelled text whose tag names no language is a last resort.
    """
    good_labels_df = (
        labels.groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .filter("quality = 1")
    )
    joined_df = lookup_join(
        docs.select("doc_id", "lang", "text"), good_labels_df, ["doc_id"]
    )
    labelled_refs = quality.fit_references(joined_df.filter("quality = 1"))
    excluded_langs = [*_NO_LANGUAGE, *(reference.lang for reference in labelled_refs)]
    fallback_refs = quality.fit_references(
        docs.filter(~col("lang").isin(excluded_langs))
    )
    if not labelled_refs:
        return fallback_refs or quality.fit_references(docs)
    return [
        *labelled_refs,
        *(replace(reference, shared=False) for reference in fallback_refs),
    ]


def fit_domain_classifier(docs: DataFrame, labels: DataFrame) -> mixing.Classifier:
    """Fit a classifier on labelled documents: good ones by language, bad ones as `LOW_QUALITY`."""
    languages_df = docs.select("doc_id", "lang").distinct()
    quality_df = labels.select("doc_id", "quality").distinct()
    domain = when(col("quality") == 1, col("lang")).when(
        col("quality") == 0, LOW_QUALITY
    )
    labelled_df = quality_df.join(languages_df, "doc_id").withColumn("domain", domain)
    return mixing.fit_classifier(docs, labelled_df, list(TARGET_MIX.weights))
