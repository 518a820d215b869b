"""Benchmark decontamination using suffix arrays of the training text.

Each task splits its documents into shards, builds a word-level suffix array per shard, and searches
it for every suffix of every benchmark item. The search does not shuffle documents; the benchmark
is broadcast in blocks based on its measured size, with one block per pass.

Tokenization lowercases A to Z and splits on ASCII characters that are neither letters nor
digits.
"""

import math
import pickle
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    explode_outer,
    flatten,
    greatest,
    length,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from adtally.limits import broadcast_bytes
from adtally.llm.batches import concat_ranges, slices_by_size, values
from adtally.llm.columns import (
    materialize_to_storage,
    text_key,
    text_or_empty,
    row_struct,
)
from adtally.llm.suffix_array import SENTINEL, SuffixArray
from adtally.operators.joins import lookup_join

_NORMALISATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()
_SHARD_BYTES = 4 << 20
# Approximate bytes used by a block's arrays and vocabulary per byte of input text.
_BLOCK_GROWTH = 6
_MATCH_RESULT_SCHEMA = "struct<n_words: long, spans: array<struct<start: long, end: long, item_id: string>>>"


class _BenchmarkBlock(NamedTuple):
    """An encoded benchmark block. `query`, `item` and `left` have one entry per word (suffix)."""

    ids: list[str]
    vocabulary: dict[bytes, int]
    sizes: np.ndarray
    query: np.ndarray
    item: np.ndarray
    left: np.ndarray


def measure_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, min_percent: int = 5
) -> DataFrame:
    """Measure each document's overlap with the items (`item_id`, `text`) in `benchmark`.

    A word is a hit if it is part of an exact match of at least `window` words, or of an entire
    shorter item. Returns `doc_id`, `n_words`, `spans` (`start` and `end` word offsets, and
    `item_id`), `n_hit`, the sorted `item_ids` as strings, and `contaminated`, which is true if
    there is at least one hit and hits make up at least `min_percent` of the words.

    Null text counts as empty in both inputs. Items that share an id count as one, and a null id is
    treated as the empty string. Returns one row per input row; an empty benchmark produces no hits.
    """
    return _with_contamination_metrics(
        docs, col("doc_id"), benchmark, window, min_percent
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, min_percent: int = 5
) -> DataFrame:
    """Drop the rows of `docs` that `measure_contamination` flags as contaminated."""
    metrics_df = _with_contamination_metrics(
        docs, row_struct(), benchmark, window, min_percent
    )
    return metrics_df.filter("not contaminated").select("row.*")


def longest_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Find one occurrence of each item's longest exact match in the corpus, however short.

    Returns `item_id`, `n_words`, `doc_id` and `start`. Items with no matching words are
    omitted.
    """
    blocks = _blocks(benchmark)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slices_by_size(batch["text"], _SHARD_BYTES):
                for block in blocks:
                    shard = _Shard(
                        values(batch["text"][row_slice]), _BenchmarkBlock(*block.value)
                    )
                    yield shard.best_matches(batch["doc_id"][row_slice])

    texts_df = docs.select(
        col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")
    )
    matches_df = texts_df.mapInArrow(
        search, "item_id string, n_words long, doc_id long, start long"
    )
    best_match = F.max(struct("n_words", "doc_id", "start")).alias("best")
    return matches_df.groupBy("item_id").agg(best_match).select("item_id", "best.*")


class _Shard:
    """An indexed shard of documents, with its longest match for every suffix of `items`."""

    def __init__(self, texts: Iterable[bytes], items: _BenchmarkBlock):
        token_ids, bounds = [], [0]
        for text in texts:
            token_ids += map(items.vocabulary.get, _tokenize(text), repeat(SENTINEL))
            token_ids.append(SENTINEL)
            bounds.append(len(token_ids))
        self.items = items
        self.bounds = np.array(bounds)
        self.index = SuffixArray(np.array(token_ids, np.int32))
        suffix_starts = np.arange(len(items.query))
        self.longest, self.places = self.index.longest_matches(
            items.query, suffix_starts, items.left
        )

    def hits(self, window: int) -> pa.StructArray:
        """Return each document's word count and its matching windows, merged into spans per item."""
        item, start = self._occurrences(window)
        end = start + np.minimum(self.items.sizes[item], window)
        is_span_start = np.ones(len(item), bool)
        is_span_start[1:] = (item[1:] != item[:-1]) | (start[1:] > end[:-1])
        item = item[is_span_start]
        start = start[is_span_start]
        end = end[np.roll(is_span_start, -1)]

        by_position = np.argsort(start)
        item = item[by_position]
        start = start[by_position]
        end = end[by_position]
        doc_start = self.bounds[self._document(start)]
        spans = pa.StructArray.from_arrays(
            [start - doc_start, end - doc_start, self._ids(item)],
            ["start", "end", "item_id"],
        )
        offsets = np.searchsorted(start, self.bounds).astype(np.int32)
        columns = [np.diff(self.bounds) - 1, pa.ListArray.from_arrays(offsets, spans)]
        return pa.StructArray.from_arrays(columns, ["n_words", "spans"])

    def best_matches(self, doc_ids: pa.Array) -> pa.RecordBatch:
        """Return the longest match for each item, omitting unmatched items."""
        by_length = np.argsort(-self.longest, kind="stable")[
            : np.count_nonzero(self.longest)
        ]
        item, first_indices = np.unique(self.items.item[by_length], return_index=True)
        positions = self.places[by_length[first_indices]]
        doc_indices = self._document(positions)
        return pa.record_batch(
            {
                "item_id": self._ids(item),
                "n_words": self.longest[by_length[first_indices]],
                "doc_id": doc_ids.take(doc_indices),
                "start": positions - self.bounds[doc_indices],
            }
        )

    def _occurrences(self, window: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the item index and position of every window match, sorted by item and position."""
        items = self.items
        widths = np.minimum(items.sizes[items.item], window)
        matched = np.flatnonzero(self.longest >= widths)
        lower = self.index.bisect(items.query, matched, widths[matched])
        upper = self.index.bisect(items.query, matched, widths[matched], past=True)
        # Deduplicate windows that repeat within an item so each is located only once.
        item, lower, upper = np.unique([items.item[matched], lower, upper], axis=1)
        item = np.repeat(item, upper - lower)
        positions = self.index.order[concat_ranges(lower, upper)]
        sort_order = np.lexsort((positions, item))
        return item[sort_order], positions[sort_order]

    def _document(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def _ids(self, item_indices: np.ndarray) -> pa.Array:
        return pa.array(
            [self.items.ids[item] for item in item_indices.tolist()], pa.string()
        )


def _tokenize(text: bytes) -> list[bytes]:
    return text.translate(_NORMALISATION_TABLE).split()


def _blocks(benchmark: DataFrame) -> list[Broadcast]:
    """Encode the benchmark as token ids and broadcast it in blocks, based on its measured size.

    Encoding runs on the executors. Encoded blocks are collected and broadcast one at a time.
    """

    def serialize_block(table: pa.Table) -> pa.Table:
        encoded = _encode_benchmark_block(
            list(zip(table["item_id"].to_pylist(), table["text"].to_pylist()))
        )
        return pa.table(
            {"block": table["block"][:1], "packed": [pickle.dumps(tuple(encoded))]}
        )

    spark = benchmark.sparkSession
    items_df = benchmark.select(
        coalesce(col("item_id").cast("string"), lit("")).alias("item_id"),
        text_or_empty().cast("binary").alias("text"),
    ).distinct()
    total_bytes = (
        items_df.agg(F.sum(length("text") + length("item_id"))).first()[0] or 1
    )
    n_blocks = math.ceil(
        total_bytes * _BLOCK_GROWTH / max(broadcast_bytes(spark), 1024)
    )
    block_col = pmod(xxhash64("item_id", "text"), lit(n_blocks))
    grouped = items_df.withColumn("block", block_col.cast("long")).groupBy("block")
    serialized_df = materialize_to_storage(
        grouped.applyInArrow(serialize_block, "block long, packed binary"), "benchmark"
    )
    blocks = [
        spark.sparkContext.broadcast(pickle.loads(row.packed))
        for block_id in range(n_blocks)
        for row in serialized_df.filter(col("block") == block_id).collect()
    ]
    return blocks or [spark.sparkContext.broadcast(tuple(_encode_benchmark_block([])))]


def _encode_benchmark_block(rows: list[tuple[str, bytes]]) -> _BenchmarkBlock:
    vocabulary, token_ids, bounds = {}, [], [0]
    for _, text in rows:
        token_ids += (
            vocabulary.setdefault(word, len(vocabulary) + 1)
            for word in _tokenize(bytes(text))
        )
        bounds.append(len(token_ids))
    sizes = np.diff(bounds)
    item = np.repeat(np.arange(len(rows)), sizes)
    suffix_lengths = np.array(bounds)[item + 1] - np.arange(len(token_ids))
    item_ids = [item_id for item_id, _ in rows]
    return _BenchmarkBlock(
        item_ids, vocabulary, sizes, np.array(token_ids, np.int32), item, suffix_lengths
    )


def _with_contamination_metrics(
    docs: DataFrame,
    passthrough_col: Column,
    benchmark: DataFrame,
    window: int,
    min_percent: int,
) -> DataFrame:
    def build_search_col(block: Broadcast) -> Column:
        @arrow_udf(_MATCH_RESULT_SCHEMA)
        def search(texts: pa.Array) -> pa.Array:
            items = _BenchmarkBlock(*block.value)
            shards = (
                texts[row_slice] for row_slice in slices_by_size(texts, _SHARD_BYTES)
            )
            return pa.concat_arrays(
                [_Shard(values(shard), items).hits(window) for shard in shards]
            )

        return search(text_or_empty().cast("binary"))

    def accumulate_coverage(acc: Column, span: Column) -> Column:
        max_end = greatest(acc[1], span["end"])
        return array(acc[0] + max_end - greatest(acc[1], span["start"]), max_end)

    *earlier_searches, last_search = map(build_search_col, _blocks(benchmark))
    matches_df = docs.select(
        passthrough_col, text_key().alias("key"), last_search.alias("found")
    )
    spans = col("found.spans")
    if earlier_searches:
        matches_df = lookup_join(
            matches_df, _find_spans_by_text(docs, earlier_searches), ["key"]
        )
        spans = concat(spans, coalesce("earlier_spans", array()))
    n_hit = col("n_hit")
    return (
        matches_df.withColumn("n_words", col("found.n_words"))
        .withColumn("spans", sort_array(spans))
        .withColumn(
            "n_hit",
            aggregate("spans", lit([0, 0]).cast("array<long>"), accumulate_coverage)[0],
        )
        .withColumn("item_ids", sort_array(array_distinct("spans.item_id")))
        .withColumn(
            "contaminated", (n_hit > 0) & (100 * n_hit >= min_percent * col("n_words"))
        )
        .drop("key", "found", "earlier_spans")
    )


def _find_spans_by_text(docs: DataFrame, search_cols: list[Column]) -> DataFrame:
    """Return the spans of each matched text. Runs one job per search so a worker holds one block."""

    def materialize_hits(search_col: Column) -> DataFrame:
        # Wrap the search in a generator so predicate pushdown does not duplicate it in the filter.
        spans = explode_outer(array(search_col["spans"])).alias("spans")
        matches_df = docs.select(text_key().alias("key"), spans).filter(
            size("spans") > 0
        )
        return materialize_to_storage(matches_df.dropDuplicates(["key"]), "hits")

    hits_df = reduce(lambda acc, df: acc.union(df), map(materialize_hits, search_cols))
    merged_spans = flatten(collect_list("spans")).alias("earlier_spans")
    return materialize_to_storage(hits_df.groupBy("key").agg(merged_spans), "spans")
