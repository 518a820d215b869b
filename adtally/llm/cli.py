"""Apply one corpus operator to the tables in a directory and write the result as Parquet.

Unlike the reports in `queries`, the outputs include the text. If a step preserves the `documents`
schema, its output can be passed to the next step with `--documents`.
"""

from argparse import ArgumentParser
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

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
from adtally.session import build_session

TableLoader = Callable[[str], DataFrame]


def extract(table: TableLoader) -> DataFrame:
    """Extract the main text from each HTML page."""
    pages = table("pages")
    return html_extraction.extract_main_text(pages, html_extraction.fit(pages))


def identify(table: TableLoader) -> DataFrame:
    """Identify each document's language with a model trained on the language-tagged documents."""
    docs = table("documents")
    return language_id.identify_language(docs, language_id.fit(docs))


def filter_quality(table: TableLoader) -> DataFrame:
    """Keep the documents that resemble natural-language prose."""
    docs = table("documents")
    return quality.filter_by_quality(
        docs, corpus.build_language_references(docs, table("labels"))
    )


def drop_near_duplicates(table: TableLoader) -> DataFrame:
    """Keep one document from each group of near duplicates."""
    return simhash.drop_near_duplicates(table("documents"))


def cut_repeats(table: TableLoader) -> DataFrame:
    """Remove duplicated passages from each document."""
    return substring_dedup.remove_repeated_passages(table("documents"))


def decontaminate(table: TableLoader) -> DataFrame:
    """Keep the documents that have little or no overlap with the benchmark."""
    return decontamination.drop_contaminated(table("documents"), table("benchmark"))


def locate_benchmark(table: TableLoader) -> DataFrame:
    """Find the longest exact match of each benchmark item in the documents."""
    return decontamination.longest_matches(table("documents"), table("benchmark"))


def find_secrets(table: TableLoader) -> DataFrame:
    """Locate secret keys and passwords in each document."""
    return secret_scan.find_secrets(table("documents"))


def sanitise(table: TableLoader) -> DataFrame:
    """Mask PII in each document, along with the words that reveal it."""
    return pii.sanitise(table("documents"))


def mix(table: TableLoader) -> DataFrame:
    """Downsample or upsample documents so each domain has its target share of tokens."""
    docs = table("documents")
    return mixing.resample(
        docs, corpus.fit_domain_classifier(docs, table("labels")), corpus.TARGET_MIX
    )


def shard(table: TableLoader) -> DataFrame:
    """Partition the documents into size-limited shards, with one directory per shard."""
    return sharding.repartition_by_shard(table("documents"))


STEPS = {
    "extract": extract,
    "identify": identify,
    "filter-quality": filter_quality,
    "drop-near-duplicates": drop_near_duplicates,
    "cut-repeats": cut_repeats,
    "decontaminate": decontaminate,
    "locate-benchmark": locate_benchmark,
    "find-secrets": find_secrets,
    "sanitise": sanitise,
    "mix": mix,
    "shard": shard,
}


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    spark = build_session(f"adtally corpus {args.step}", options=dict(args.conf))

    def load_table(name: str) -> DataFrame:
        if name == "documents" and args.documents:
            return spark.read.parquet(args.documents)
        return corpus.read(spark, args.folder, name)

    step = STEPS[args.step]
    step(load_table).write.parquet(
        args.output, partitionBy="shard" if step is shard else None
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="python -m adtally.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="step", metavar="STEP", required=True)
    for name, step in STEPS.items():
        subparser = subparsers.add_parser(
            name, help=step.__doc__, description=step.__doc__
        )
        subparser.add_argument(
            "folder", help="holds documents, labels, benchmark and pages"
        )
        subparser.add_argument("output", help="a folder that does not exist yet")
        subparser.add_argument(
            "--documents", help="read these instead of the folder's documents"
        )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            type=_parse_setting,
            metavar="KEY=VALUE",
        )
    return parser


def _parse_setting(argument: str) -> tuple[str, str]:
    key, value = argument.split("=", 1)
    return key, value
