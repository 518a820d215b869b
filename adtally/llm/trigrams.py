"""Trigram indexing of texts and conversion of regular expressions to index queries (Cox, 2012).

Trigrams are three UTF-8 bytes with A to Z lowercased, so one index supports both case-sensitive and
case-insensitive patterns.
"""

import re
from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from re import _parser as syntax

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_union,
    coalesce,
    col,
    xxhash64,
)

from adtally.llm.batches import slices_by_size
from adtally.llm.columns import text_or_empty

# Subexpressions that match more strings than this are not enumerated.
_MAX_STRINGS = 16
_SEGMENT_BYTES = 4 << 20


@dataclass(frozen=True)
class Query:
    """An AND (if `needs_all`) or an OR of `parts`, which are trigrams and nested queries."""

    needs_all: bool
    parts: frozenset["Query | bytes"]

    def trigrams(self) -> set[bytes]:
        """Return all trigrams referenced by the query."""
        trigram_sets = (
            {part} if isinstance(part, bytes) else part.trigrams()
            for part in self.parts
        )
        return set().union(*trigram_sets)


MATCH_ALL = Query(True, frozenset())


def regex_to_query(pattern: str) -> Query:
    """Build a query satisfied by every text containing a match of `pattern` under `re.ASCII`.

    Return `MATCH_ALL` if the pattern has no required trigrams.
    """
    return _as_query(_analyse_sequence(syntax.parse(pattern, re.ASCII)))


def text_id() -> Column:
    """Return the hash that identifies a text in the index. Collisions only add extra candidates."""
    return xxhash64(text_or_empty()).alias("text_id")


def build_index(
    docs: DataFrame, trigrams: Collection[bytes] | None = None
) -> DataFrame:
    """Build an index with one row per corpus segment, whose `postings` maps trigrams to text ids.

    Each segment covers a few megabytes of text, which avoids hot posting lists and needs no shuffle.
    If `trigrams` is None, all trigrams are indexed and the result can be stored for any later query.
    """
    trigram_codes = (
        None if trigrams is None else [int.from_bytes(trigram) for trigram in trigrams]
    )

    def index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trigram_mask = np.zeros(1 << 24, bool)
        trigram_mask[slice(None) if trigram_codes is None else trigram_codes] = True
        for batch in batches:
            for row_slice in slices_by_size(batch["text"], _SEGMENT_BYTES):
                yield _build_segment(batch[row_slice], trigram_mask)

    texts = docs.select(text_id(), text_or_empty().cast("binary").alias("text"))
    return texts.mapInArrow(index_batches, "postings map<int, array<long>>")


def matching(query: Query | bytes) -> Column:
    """Return the text ids in an index segment that satisfy `query`, which must not be `MATCH_ALL`."""
    if isinstance(query, bytes):
        return coalesce(col("postings")[int.from_bytes(query)], array())
    combine = array_intersect if query.needs_all else array_union
    return reduce(combine, map(matching, query.parts))


def _build_segment(batch: pa.RecordBatch, trigram_mask: np.ndarray) -> pa.RecordBatch:
    text_ids, first_indices = np.unique(batch["text_id"].to_numpy(), return_index=True)
    texts = batch["text"].take(first_indices).to_pylist()
    text_ends = np.cumsum([len(text) for text in texts])
    data = np.frombuffer(b"".join(texts).lower(), np.uint8).astype(np.int32)
    trigram_codes = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
    positions = np.flatnonzero(trigram_mask[trigram_codes])
    text_indices = np.searchsorted(text_ends, positions, side="right")
    in_bounds = positions + 3 <= text_ends[text_indices]
    pairs = np.sort(
        (trigram_codes[positions].astype(np.int64) << 32 | text_indices)[in_bounds]
    )
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    starts = np.flatnonzero(np.diff(pairs >> 32, prepend=-1))
    offsets = np.append(starts, len(pairs)).astype(np.int32)
    posting_lists = pa.ListArray.from_arrays(offsets, text_ids[pairs & 0xFFFFFFFF])
    keys = (pairs[starts] >> 32).astype(np.int32)
    return pa.record_batch(
        {"postings": pa.MapArray.from_arrays([0, len(keys)], keys, posting_lists)}
    )


def _combine_queries(needs_all: bool, queries: Iterable[Query]) -> Query:
    parts = set()
    for query in queries:
        if query == MATCH_ALL and not needs_all:
            return MATCH_ALL
        parts |= (
            query.parts
            if query.needs_all == needs_all or len(query.parts) == 1
            else {query}
        )
    return Query(needs_all, frozenset(parts))


def _as_query(known: set[bytes] | Query) -> Query:
    """Convert a subexpression's set of matching strings to a query, or return a query unchanged."""
    if isinstance(known, Query):
        return known
    trigram_sets = ({text[i : i + 3] for i in range(len(text) - 2)} for text in known)
    return _combine_queries(
        False, (Query(True, frozenset(trigrams)) for trigrams in trigram_sets)
    )


def _analyse_sequence(nodes: Iterable[tuple]) -> set[bytes] | Query:
    required, strings = [], {b""}
    for analysis in map(_analyse_node, nodes):
        if isinstance(analysis, Query):
            required += strings, analysis
            strings = {b""}
        elif len(strings) * len(analysis) > _MAX_STRINGS:
            required.append(strings)
            strings = analysis
        else:
            strings = {prefix + suffix for prefix in strings for suffix in analysis}
    return (
        _combine_queries(True, map(_as_query, [*required, strings]))
        if required
        else strings
    )


def _analyse_node(node: tuple) -> set[bytes] | Query:
    match node:
        case syntax.LITERAL, code:
            return {chr(code).encode(errors="surrogatepass").lower()}
        case syntax.RANGE, (low, high) if high - low < _MAX_STRINGS // 2:
            return _analyse_alternation(
                [_analyse_node((syntax.LITERAL, code)) for code in range(low, high + 1)]
            )
        case syntax.IN, members:
            return _analyse_alternation([_analyse_node(member) for member in members])
        case syntax.BRANCH, (_, branches):
            return _analyse_alternation(
                [_analyse_sequence(branch) for branch in branches]
            )
        case syntax.SUBPATTERN, (_, flags, _, inner) if not flags & re.UNICODE:
            return _analyse_sequence(inner)
        case syntax.ATOMIC_GROUP, inner:
            return _analyse_sequence(inner)
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT, (
            min_count,
            max_count,
            inner,
        ):
            if max_count <= 3:
                return _analyse_alternation(
                    [
                        _analyse_sequence([*inner] * n)
                        for n in range(min_count, max_count + 1)
                    ]
                )
            return _as_query(_analyse_sequence([*inner] * min(min_count, 3)))
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT, _:
            return {b""}
    return MATCH_ALL


def _analyse_alternation(branches: list[set[bytes] | Query]) -> set[bytes] | Query:
    if all(isinstance(branch, set) for branch in branches):
        strings = set().union(*branches)
        if len(strings) <= _MAX_STRINGS:
            return strings
    return _combine_queries(False, map(_as_query, branches))
