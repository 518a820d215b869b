"""Pipeline that turns raw documents into training shards using the `adtally.llm` operators.

Every stage takes (spark, docs, sf_dir), where `sf_dir` is the directory of the corpus tables. All
but the last preserve the input columns. The first stage drops null and empty texts, and the second
drops duplicate rows. Each stage also handles such rows when run on its own, as documented by its
operator. All stages accept an empty table.
"""

from pyspark.sql import DataFrame, SparkSession

from adtally.llm import corpus, decontamination, mixing, quality, sharding, simhash
from adtally.llm.columns import materialize_to_storage


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or do not resemble natural language."""
    language_references = corpus.build_language_references(
        docs, corpus.read(spark, sf_dir, "labels")
    )
    return quality.filter_by_quality(docs, language_references)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document from each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, radius=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the content overlaps the benchmark."""
    return decontamination.drop_contaminated(
        docs, corpus.read(spark, sf_dir, "benchmark")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so that each domain has its target token share."""
    classifier = corpus.fit_domain_classifier(
        docs, corpus.read(spark, sf_dir, "labels")
    )
    return mixing.resample(docs, classifier, corpus.TARGET_MIX)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document to a shard and repartition by shard."""
    return sharding.repartition_by_shard(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result to shared storage."""
    docs = corpus.read(spark, sf_dir, "documents")
    for stage_name, stage in STAGES:
        docs = materialize_to_storage(stage(spark, docs, sf_dir), stage_name)
    return docs
