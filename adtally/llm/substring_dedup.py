"""Substring deduplication by streaming text through suffix automata of reference shards.

The corpus is matched against itself. Streaming every text through every automaton would be
quadratic, so `passages` first identifies the candidate passages and the shard each could match.
Matching statistics then confirm the duplicates, and both sides of each maximal match are removed.

The automata of the hottest shards are broadcast, up to the broadcast limit, so the most frequently
repeated passages are matched without a shuffle. Each remaining automaton is built in the task that
its passages are shuffled to.
"""

import math
import pickle
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    lit,
    pmod,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from adtally.limits import broadcast_bytes
from adtally.llm.columns import (
    text_outside_spans,
    materialize_to_storage,
    text_key,
    text_or_empty,
)
from adtally.llm.passages import find_candidate_passages, find_anchors
from adtally.llm.suffix_automaton import (
    BYTES_PER_SYMBOL,
    build_automaton,
    find_maximal_matches,
)
from adtally.operators.joins import lookup_join
from adtally.session import materialize

# Matched spans have null text. Rows with text are fragments that are still unmatched.
_RESULT_SCHEMA = "key binary, offset int, end int, text string"
_RESULT_FIELDS = {
    "key": pa.binary(),
    "offset": pa.int32(),
    "end": pa.int32(),
    "text": pa.string(),
}
# Words streamed per task, as a multiple of the shard size. Hotter shards use several tasks.
_STREAMED_PER_TASK = 10
_MAX_BROADCAST_SHARDS = 1000
# Number of copies of an automaton held in memory between collecting and broadcasting it.
_COPIES_IN_TRANSIT = 4
_WORD_AND_SPACE = r"\S+\s*"


class _ReferenceIndex(NamedTuple):
    """A shard's automaton, with each passage's start position in the shard, `key` and `offset`."""

    automaton: tuple
    starts: list[int]
    keys: list[bytes]
    offsets: list[int]


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 35, shard_words: int = 50_000
) -> DataFrame:
    """Remove every sequence of at least `min_words` words that occurs more than once in `docs`.

    Words are split on ASCII whitespace and compared by 64-bit hash. All occurrences are removed,
    including overlapping ones and those within a single text. Duplicates are detected only in the
    original input. The result has `doc_id`, `n_words`, the removed `spans` (`start` and `end` word
    offsets), `n_removed`, and the remaining `text` with its original whitespace.

    Null text is treated as empty. Texts shorter than `min_words` are unchanged, and all others lose
    every word if their row is duplicated. Each input row produces one output row.
    """
    texts = docs.select(
        "doc_id", text_key().alias("key"), text_or_empty().alias("text")
    )
    spans = _merged(
        _find_repeated_spans(texts.select("key", "text"), min_words, shard_words)
    )
    words = regexp_extract_all("text", lit(_WORD_AND_SPACE), 0)
    remaining_text = array_join(text_outside_spans(words, col("spans")), "")
    return lookup_join(texts, materialize_to_storage(spans, "repeats"), ["key"]).select(
        "doc_id",
        F.size(words).cast("long").alias("n_words"),
        coalesce("spans", array()).alias("spans"),
        zeroifnull("n_removed").alias("n_removed"),
        when(col("spans").isNull(), col("text"))
        .otherwise(remaining_text)
        .alias("text"),
    )


def _find_repeated_spans(
    texts: DataFrame, min_words: int, shard_words: int
) -> DataFrame:
    """Return possibly overlapping spans (`key`, `offset`, `end`) covering all repeated windows.

    Windows that share an anchor with the reference but do not match it may still match each other.
    They are reprocessed in another pass that uses the whole window as the anchor.
    """
    fragments = texts.withColumn("offset", lit(0))
    anchors = find_anchors(
        fragments, min_words, anchor_words=math.ceil(0.4 * min_words)
    )
    full_text_spans = anchors.groupBy("key", "offset").agg(
        (F.max("stop") + (min_words - 1)).alias("end"),
        count_if(col("start") == 0).alias("rows"),
    )
    spans = full_text_spans.filter("rows > 1").drop("rows")
    while True:
        passages = find_candidate_passages(fragments, anchors, min_words)
        results = materialize_to_storage(
            _match_all_shards(passages, min_words, shard_words), "matches"
        )
        spans = spans.unionByName(results.filter("text is null").drop("text"))
        fragments = results.filter("text is not null").drop("end")
        if fragments.isEmpty():
            return spans
        anchors = find_anchors(fragments, min_words, anchor_words=min_words)


def _merged(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans, returning sorted `spans` and `n_removed` per `key`."""
    key_window = Window.partitionBy("key").orderBy("offset", "end")
    prev_max_end = F.max("end").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.distinct()
        .withColumn("opens", coalesce(col("offset") > prev_max_end, lit(True)))
        .withColumn("start", F.max(when(col("opens"), col("offset"))).over(key_window))
        .groupBy("key", "start")
        .agg(F.max("end").alias("end"))
        .groupBy("key")
        .agg(
            sort_array(collect_list(struct("start", "end"))).alias("spans"),
            F.sum(col("end") - col("start")).alias("n_removed"),
        )
    )


def _match_all_shards(
    passages: DataFrame, min_words: int, shard_words: int
) -> DataFrame:
    """Shard the reference passages and match every other passage against its assigned shard."""
    is_reference = col("is_reference")
    reference_words = F.sum(when(is_reference, col("n_words") + 1)).alias(
        "reference_words"
    )
    streamed_words = F.sum(when(~is_reference, col("n_words"))).alias("streamed_words")
    num_shards = math.ceil(
        (passages.agg(reference_words).first()[0] or 1) / shard_words
    )
    passages = passages.withColumn("shard", pmod("owner", lit(num_shards)))
    shard_stats = materialize(
        passages.groupBy("shard").agg(reference_words, streamed_words)
    )

    hot_shards = shard_stats.orderBy(desc("streamed_words"), "shard").take(
        _MAX_BROADCAST_SHARDS
    )
    cumulative_bytes = accumulate(
        row.reference_words * BYTES_PER_SYMBOL for row in hot_shards
    )
    max_bytes = broadcast_bytes(passages.sparkSession) // _COPIES_IN_TRANSIT
    broadcast_shards = [
        row.shard
        for row, size in zip(hot_shards, cumulative_bytes)
        if size <= max_bytes
    ]
    is_broadcast = col("shard").isin(broadcast_shards)
    references = _broadcast_references(passages.filter(is_broadcast & is_reference))

    def match_broadcast_shards(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in pc.unique(batch["shard"]).to_pylist():
                shard_batch = batch.filter(pc.equal(batch["shard"], shard))
                yield _match_passages(
                    shard_batch, _ReferenceIndex(*references.value[shard]), min_words
                )

    def match_shuffled_shard(group: pa.Table) -> pa.Table:
        reference = _build_reference_index(group.filter(group["is_reference"]))
        streamed = group.filter(pc.invert(group["is_reference"]))
        return pa.Table.from_batches([_match_passages(streamed, reference, min_words)])

    num_tasks = ceil(col("streamed_words") / (_STREAMED_PER_TASK * shard_words)).alias(
        "tasks"
    )
    hashed_task = array(pmod(xxhash64("key", "offset"), "tasks"))
    task_ids = when(is_reference, sequence(lit(0), col("tasks") - 1)).otherwise(
        hashed_task
    )
    shuffled_results = (
        lookup_join(
            passages.filter(~is_broadcast),
            shard_stats.select("shard", num_tasks),
            ["shard"],
        )
        .select(
            "shard",
            explode(task_ids).alias("task"),
            "is_reference",
            "key",
            "offset",
            "text",
        )
        .groupBy("shard", "task")
        .applyInArrow(match_shuffled_shard, _RESULT_SCHEMA)
    )
    broadcast_results = passages.filter(is_broadcast & ~is_reference).mapInArrow(
        match_broadcast_shards, _RESULT_SCHEMA
    )
    return broadcast_results.unionByName(shuffled_results)


def _broadcast_references(passages: DataFrame) -> Broadcast:
    """Build each shard's reference index on an executor, then collect and broadcast them."""

    def build_serialized_index(shard: pa.Table) -> pa.Table:
        serialized = pickle.dumps(tuple(_build_reference_index(shard)))
        return pa.table({"shard": shard["shard"][:1], "built": [serialized]})

    rows = (
        passages.groupBy("shard")
        .applyInArrow(build_serialized_index, "shard long, built binary")
        .collect()
    )
    references = {row.shard: pickle.loads(row.built) for row in rows}
    return passages.sparkSession.sparkContext.broadcast(references)


def _build_reference_index(passages: pa.Table) -> _ReferenceIndex:
    symbols, starts = [], []
    for text in passages["text"].cast(pa.large_binary()).to_pylist():
        starts.append(len(symbols))
        symbols += map(xxhash.xxh3_64_intdigest, text.split())
        # Words are never empty, so this separator stops matches from crossing passage boundaries.
        symbols.append(xxhash.xxh3_64_intdigest(b""))
    keys = passages["key"].to_pylist()
    offsets = passages["offset"].to_pylist()
    return _ReferenceIndex(tuple(build_automaton(symbols)), starts, keys, offsets)


def _match_passages(
    passages: pa.Table | pa.RecordBatch, reference: _ReferenceIndex, min_words: int
) -> pa.RecordBatch:
    """Return the spans on both sides of each match, plus fragments covering unmatched windows."""
    rows = set()
    texts = passages["text"].cast(pa.large_binary()).to_pylist()
    keys = passages["key"].to_pylist()
    offsets = passages["offset"].to_pylist()
    for key, offset, text in zip(keys, offsets, texts):
        words = text.split()
        symbols = map(xxhash.xxh3_64_intdigest, words)
        matched, unmatched, next_window_start = [], [], 0
        for start, shard_position, length in find_maximal_matches(
            reference.automaton, symbols, min_words
        ):
            ref_idx = bisect_right(reference.starts, shard_position) - 1
            ref_offset = (
                reference.offsets[ref_idx] + shard_position - reference.starts[ref_idx]
            )
            rows.add((reference.keys[ref_idx], ref_offset, ref_offset + length, None))
            _append_or_merge_span(matched, start, start + length)
            if start > next_window_start:
                _append_or_merge_span(
                    unmatched, next_window_start, start + min_words - 1
                )
            next_window_start = start + length - min_words + 1
        if next_window_start + min_words <= len(words):
            _append_or_merge_span(unmatched, next_window_start, len(words))
        rows.update((key, offset + start, offset + end, None) for start, end in matched)
        for start, end in unmatched:
            rows.add((key, offset + start, offset + end, b" ".join(words[start:end])))
    result_type = pa.struct(_RESULT_FIELDS)
    return pa.RecordBatch.from_struct_array(pa.array(list(rows), result_type))


def _append_or_merge_span(spans: list[list[int]], start: int, end: int) -> None:
    """Append a span, or merge it into the last one if they overlap or are adjacent.

    Periodic text would otherwise produce one span per word.
    """
    if spans and start <= spans[-1][1]:
        spans[-1][1] = end
    else:
        spans.append([start, end])
