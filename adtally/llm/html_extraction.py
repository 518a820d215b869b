"""Main text extraction from HTML pages, using gradient-boosted trees over DOM nodes.

The model predicts the log-odds that each node's subtree contains main text. Decoding then selects
the most likely set of nodes in which no selected node has a dropped ancestor. This excludes long
paragraphs in comment sections and retains short lines in articles whose wrapper scores poorly.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    length,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from adtally.llm.batches import slices_by_size, values
from adtally.llm.dom import Forest
from adtally.llm.layouts import MAIN_TEXT_MARKER, LayoutGenerator
from adtally.session import materialize, make_work_path

_PARSE_BATCH_BYTES = 2 << 20
_MAX_SAMPLE_PAGE_BYTES = 100_000
_TRAINING_TASKS = 4


@dataclass(frozen=True)
class RegressionTree:
    """A regression tree stored as arrays indexed by node.

    The root is node 0. Both child pointers of a leaf point to the leaf itself.
    """

    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    value: np.ndarray

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the leaf value for each row of `features`."""
        rows = np.arange(len(features))
        node = np.zeros(len(features), np.int64)
        while True:
            goes_right = features[rows, self.feature[node]] > self.threshold[node]
            node, previous = self.children.take(2 * node + goes_right), node
            if np.array_equal(node, previous):
                return self.value[node]


def fit(
    pages: DataFrame,
    sample_pages: int = 200,
    layouts: int = 2000,
    trees: int = 16,
    depth: int = 8,
) -> list[RegressionTree]:
    """Train gradient-boosted trees on a hash-based sample of `pages`.

    The sample has at most `sample_pages` pages of up to 100 kB each. Pages with an <article> or
    <main> are labelled from those landmarks. The sampled words are also used to generate about
    `layouts` synthetic pages, so the model generalizes to pages without landmarks.
    """
    spark = pages.sparkSession
    sample_fraction = min(1.0, 4 * sample_pages / max(pages.count(), 1))
    sampled_df = (
        pages.select(
            xxhash64("page_id", "html").alias("seed"), col("html").cast("binary")
        )
        .filter(length("html") <= _MAX_SAMPLE_PAGE_BYTES)
        .filter(shiftrightunsigned("seed", 1) <= sample_fraction * 2.0**63)
        .orderBy("seed")
        .limit(sample_pages)
    )
    # Add an empty page so that layouts are generated even when the sample is empty.
    empty_page_df = spark.range(0, 1, numPartitions=1).select("id", lit(b""))
    source_pages_df = materialize(
        sampled_df.union(empty_page_df).repartition(_TRAINING_TASKS)
    )
    layouts_per_page = math.ceil(layouts / source_pages_df.count())

    def generate_examples(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for seed, html in zip(values(batch["seed"]), _decode_html(batch["html"])):
                yield _build_training_examples(html, seed, layouts_per_page)

    examples_df = source_pages_df.mapInArrow(
        generate_examples, "label double, features array<float>"
    )
    classifier = GBTClassifier(
        maxIter=trees,
        maxDepth=depth,
        stepSize=0.4,
        minInstancesPerNode=10,
        featureSubsetStrategy="onethird",
        seed=0,
    )
    training_df = materialize(
        examples_df.withColumn("features", array_to_vector("features"))
    )
    return _export_trees(spark, classifier.fit(training_df))


def extract_main_text(pages: DataFrame, model: list[RegressionTree]) -> DataFrame:
    """Return `page_id`, `url` and the main `text` extracted from each page's full `html`.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    by a blank line. A single <br> counts as whitespace; two in a row end a block. Malformed markup
    is parsed as a browser would. Null or empty pages, and pages without an article, yield an empty
    string. Returns one row per input row, including duplicates, in one pass without a shuffle.
    """

    @arrow_udf("string")
    def extract_udf(html: pa.Array) -> pa.Array:
        forests = (
            Forest(_decode_html(html[rows]))
            for rows in slices_by_size(html, _PARSE_BATCH_BYTES)
        )
        return pa.concat_arrays(
            [_predict_main_texts(forest, model) for forest in forests]
        )

    return pages.select(
        "page_id", "url", extract_udf(col("html").cast("binary")).alias("text")
    )


def decode(parents: list[int], log_odds: list[float]) -> list[bool]:
    """Return the node mask that maximizes total log-odds and includes each selected node's parent.

    Parents must precede their children. Root nodes have parent -1.
    """
    subtree_scores = [*log_odds, 0.0]
    for node in reversed(range(len(parents))):
        if subtree_scores[node] > 0:
            subtree_scores[parents[node]] += subtree_scores[node]
    keep_mask = [True] * len(subtree_scores)
    for node, parent in enumerate(parents):
        keep_mask[node] = subtree_scores[node] > 0 and keep_mask[parent]
    return keep_mask[:-1]


def _decode_html(html: pa.Array) -> Iterator[str]:
    return ((page or b"").decode(errors="replace") for page in values(html))


def _predict_main_texts(forest: Forest, model: list[RegressionTree]) -> pa.Array:
    features = forest.features()
    log_odds = sum(tree.predict(features) for tree in model) * (
        forest.below(forest.chars) > 0
    )
    keep_mask = np.array(decode(forest.parent.tolist(), log_odds.tolist())) & (
        forest.chars > 0
    )
    blocks_by_page = [[] for _ in range(forest.page[-1] + 1)]
    for node, page in zip(
        np.flatnonzero(keep_mask).tolist(), forest.page[keep_mask].tolist()
    ):
        blocks_by_page[page].append(forest.text[node])
    return pa.array(["\n\n".join(blocks) for blocks in blocks_by_page], pa.string())


def _build_training_examples(html: str, seed: int, layouts: int) -> pa.RecordBatch:
    """Return labelled nodes from a page (if it has landmarks) and layouts built from its words."""
    generator = LayoutGenerator(" ".join(Forest([html]).text).split(), seed)
    forest = Forest([html, *(generator.page() for _ in range(layouts))])
    has_marker = [text.startswith(MAIN_TEXT_MARKER) for text in forest.text]
    is_main = np.where(forest.page == 0, _label_by_landmarks(forest), has_marker) & (
        forest.chars > 0
    )
    labels = forest.below(is_main) > 0
    valid_mask = (forest.below(forest.chars) > 0) & ((forest.page > 0) | labels[0])
    features = pa.array(list(forest.features()[valid_mask]), pa.list_(pa.float32()))
    return pa.record_batch(
        {"label": labels[valid_mask].astype(float), "features": features}
    )


def _label_by_landmarks(forest: Forest) -> np.ndarray:
    """Return a mask of main text nodes based on the first page's <article> or <main> tags."""
    is_landmark = forest.has("main_tag")
    # A node named like boilerplate is a page wrapper if it contains the first landmark.
    is_wrapper = forest.below(is_landmark & (np.cumsum(is_landmark) == 1)) > 0
    # If any <article> contains a title, treat untitled ones as comments or teasers.
    is_article = forest.has("article_tag") & (forest.page == 0)
    has_title = forest.below(forest.has("title_tag")) > 0
    is_boilerplate = (
        forest.frame() & ~is_wrapper
        | is_article & ~has_title & (is_article & has_title).any()
    )
    return (forest.above(is_landmark) > 0) & (forest.above(is_boilerplate) == 0)


def _export_trees(
    spark: SparkSession, model: GBTClassificationModel
) -> list[RegressionTree]:
    """Export the trees as NumPy arrays so that a page can be parsed and scored in the same task."""
    path = make_work_path(spark, "extraction-model")
    model.save(path)
    nodes = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*").collect()
    trees = []
    for tree_id, group in groupby(
        sorted(nodes, key=lambda n: (n.treeID, n.id)), lambda n: n.treeID
    ):
        weight = model.treeWeights[tree_id]
        rows = [
            (
                (0, 0.0, (node.id, node.id), 2 * weight * node.prediction)
                if node.leftChild < 0
                else (
                    node.split.featureIndex,
                    node.split.leftCategoriesOrThreshold[0],
                    (node.leftChild, node.rightChild),
                    0.0,
                )
            )
            for node in group
        ]
        trees.append(RegressionTree(*map(np.array, zip(*rows))))
    return trees
