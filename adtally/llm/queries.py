"""Compact per-row reports that run each operator on its full table with production settings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    format_string,
    length,
    sha2,
    size,
    transform,
    zeroifnull,
)

from adtally.llm import (
    corpus,
    decontamination,
    html_extraction,
    language_id,
    mixing,
    pii,
    quality,
    secret_scan,
    sharding,
    simhash,
    substring_dedup,
)
from adtally.llm.columns import split_words


def quality_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, distances from the language references and pass/fail flags."""
    docs = corpus.read(spark, data_dir, "documents")
    references = corpus.build_language_references(
        docs, corpus.read(spark, data_dir, "labels")
    )
    return quality.evaluate_quality(docs, references).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "char_distance",
        "word_distance",
    )


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each page as plain text."""
    pages = corpus.read(spark, data_dir, "pages")
    texts = html_extraction.extract_main_text(pages, html_extraction.fit(pages))
    return texts.withColumn("n_chars", length("text").cast("long"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(corpus.read(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def extendible_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard assignment."""
    sharded = sharding.assign_shards(corpus.read(spark, data_dir, "documents"))
    return sharded.select("doc_id", *sharding.SHARD_COLUMNS)


def soft_mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling rate for the target mixture and its per-domain posteriors."""
    docs = corpus.read(spark, data_dir, "documents")
    classifier = corpus.fit_domain_classifier(
        docs, corpus.read(spark, data_dir, "labels")
    )
    rates = mixing.sampling_rates(docs, classifier, corpus.TARGET_MIX)
    posteriors = {
        f"p_{domain}": zeroifnull(col("posteriors")[domain])
        for domain in corpus.TARGET_MIX.weights
    }
    return rates.withColumns(posteriors).drop("posteriors")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the secrets in each document: counts and a digest for the base rules, and all spans."""
    detections = secret_scan.find_secrets(corpus.read(spark, data_dir, "documents"))
    return _build_span_report(
        detections, [rule.kind for rule in secret_scan.BASE_RULES]
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII in each document: counts and a digest of the entities, and all spans."""
    detections = pii.sanitise(corpus.read(spark, data_dir, "documents"))
    return _build_span_report(detections, list(pii.ENTITY_PATTERNS))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a fifth from training to measure accuracy.

    Documents with a null id are excluded from both the training and held-out sets.
    """
    docs = corpus.read(spark, data_dir, "documents")
    fold = crc32(col("doc_id").cast("string")) % 5
    predictions = language_id.identify_language(
        docs, language_id.fit(docs.filter(fold != 0))
    )
    held_out = fold.eqNullSafe(0).alias("held_out")
    return predictions.select("doc_id", held_out, "lang_pred", "score", "bits_per_byte")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words in repeated passages and a digest of the remainder."""
    deduplicated = substring_dedup.remove_repeated_passages(
        corpus.read(spark, data_dir, "documents")
    )
    digest = sha2(array_join(split_words(col("text")), " "), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words matching benchmark items and a digest of the item ids."""
    docs = corpus.read(spark, data_dir, "documents")
    contamination = decontamination.measure_contamination(
        docs, corpus.read(spark, data_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def _build_span_report(detections: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    return detections.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )
