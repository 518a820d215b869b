"""Candidate generation for duplicate passage detection, without an all-pairs comparison.

Each sliding window of words has an anchor: the minimum hash of its n-grams (winnowing; Schleimer,
Wilkerson and Aiken, 2003). Identical windows have the same anchor, and adjacent windows usually
share one, so there are few anchors. A window whose anchor occurs only once cannot be a duplicate.
For each remaining anchor, one occurrence is chosen as the reference to match the others against.
"""

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    bool_or,
    coalesce,
    col,
    collect_set,
    expr,
    get,
    inline,
    lit,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from adtally.llm.batches import values
from adtally.llm.columns import let, materialize_to_storage, split_words
from adtally.operators.joins import lookup_join

_ANCHOR_FIELDS = ["anchor", "start", "stop", "again"]
_ANCHORS_SCHEMA = "array<struct<anchor: long, start: int, stop: int, again: boolean>>"
# Longer texts are split across multiple owner IDs, so they need not fit in one reference shard.
_OWNER_WORDS = 10_000
_WINDOWS_PER_BATCH = 1 << 16


def find_anchors(
    chunks_df: DataFrame, window_size: int, anchor_words: int
) -> DataFrame:
    """Return one row per run of windows sharing an anchor in `chunks_df` (`key`, `offset`, `text`).

    A run's windows begin at word positions in [`start`, `stop`). `again` is true if the same anchor
    occurred earlier in the chunk.
    """
    weights = (
        np.random.default_rng(0).integers(1 << 64, size=anchor_words, dtype=np.uint64)
        | 1
    )

    @arrow_udf(_ANCHORS_SCHEMA)
    def find_anchors_udf(texts: pa.Array) -> pa.Array:
        runs = [_find_anchor_runs(text, window_size, weights) for text in values(texts)]
        offsets = np.cumsum([0, *(len(run[0]) for run in runs)], dtype=np.int32)
        fields = [np.concatenate(field) for field in zip(*runs)]
        return pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(fields, _ANCHOR_FIELDS)
        )

    anchor_cols = inline(find_anchors_udf(col("text").cast("binary")))
    return materialize_to_storage(
        chunks_df.select("key", "offset", anchor_cols), "anchors"
    )


def find_candidate_passages(
    chunks_df: DataFrame, anchors_df: DataFrame, window_size: int
) -> DataFrame:
    """Return the passages (`key`, `offset`, `n_words`, `text`) whose anchors occur more than once.

    Windows with the same anchor share an `owner`, the ID of the text containing the reference
    occurrence; that passage is flagged `is_reference`. Each window belongs to at most one passage.
    Duplicate chunks are counted once.
    """
    segment_id = xxhash64("key", "offset", expr(f"start div {_OWNER_WORDS}"))
    owners_df = (
        anchors_df.groupBy("anchor")
        .agg(
            F.min(when(~col("again"), segment_id)).alias("owner"),
            F.max(segment_id).alias("other"),
            bool_or("again").alias("recurs"),
        )
        .filter("recurs or owner != other")
        .select("anchor", "owner")
    )
    is_reference = (~col("again") & (segment_id == col("owner"))).alias("is_reference")
    run_struct = struct("start", "stop", struct("owner", is_reference).alias("role"))
    runs_df = (
        lookup_join(anchors_df, materialize_to_storage(owners_df, "owners"), ["anchor"])
        .filter("owner is not null")
        .groupBy("key", "offset")
        .agg(
            let(sort_array(collect_set(run_struct)), _merge_adjacent_runs).alias(
                "claims"
            )
        )
    )

    def extract_passages(words: Column) -> Column:
        def build_passage(run: Column) -> Column:
            n_words = run["stop"] - run["start"] + (window_size - 1)
            return struct(
                (col("offset") + run["start"]).alias("offset"),
                n_words.alias("n_words"),
                array_join(F.slice(words, run["start"] + 1, n_words), " ").alias(
                    "text"
                ),
                run["role"]["owner"].alias("owner"),
                run["role"]["is_reference"].alias("is_reference"),
            )

        return transform("claims", build_passage)

    joined_df = lookup_join(
        chunks_df, materialize_to_storage(runs_df, "claims"), ["key", "offset"]
    )
    passage_cols = inline(let(split_words(col("text")), extract_passages))
    candidates_df = joined_df.filter("claims is not null").select("key", passage_cols)
    return materialize_to_storage(candidates_df.distinct(), "passages")


def _find_anchor_runs(
    text: bytes, window_size: int, weights: np.ndarray
) -> tuple[np.ndarray, ...]:
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, text.split()), np.uint64)
    if len(word_hashes) < window_size:
        return tuple(
            np.empty(0, dtype) for dtype in (np.int64, np.int32, np.int32, bool)
        )
    ngram_hashes = np.correlate(word_hashes, weights).view(np.int64)
    windows = sliding_window_view(ngram_hashes, window_size - len(weights) + 1)
    anchor_positions = np.arange(len(windows))
    for batch_start in range(0, len(windows), _WINDOWS_PER_BATCH):
        batch = slice(batch_start, batch_start + _WINDOWS_PER_BATCH)
        anchor_positions[batch] += windows[batch].argmin(axis=1)
    change_points = np.flatnonzero(anchor_positions[1:] != anchor_positions[:-1]) + 1
    bounds = np.concatenate(
        [[0], change_points, [len(anchor_positions)]], dtype=np.int32
    )
    anchors = ngram_hashes[anchor_positions[bounds[:-1]]]
    is_duplicate = np.ones(len(anchors), bool)
    is_duplicate[np.unique(anchors, return_index=True)[1]] = False
    return anchors, bounds[:-1], bounds[1:], is_duplicate


def _merge_adjacent_runs(runs: Column) -> Column:
    """Merge contiguous runs that have the same `role`. The runs must be sorted."""

    def is_boundary(left: Column, right: Column) -> Column:
        can_merge = (left["stop"] == right["start"]) & (left["role"] == right["role"])
        return ~coalesce(can_merge, lit(False))

    first_runs = F.filter(
        runs, lambda run, index: is_boundary(get(runs, index - 1), run)
    )
    last_runs = F.filter(
        runs, lambda run, index: is_boundary(run, get(runs, index + 1))
    )
    return zip_with(
        first_runs, last_runs, lambda first, last: first.withField("stop", last["stop"])
    )
