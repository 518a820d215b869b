"""The suffix automaton of a sequence (Blumer et al., 1985), which accepts all its substrings."""

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np

# A sequence of n symbols produces at most 2n states (16 bytes each) and 3n edges (12 bytes each).
BYTES_PER_SYMBOL = 68


class SuffixAutomaton(NamedTuple):
    """States and edges stored as flat arrays, so executors can use them without rebuilding.

    State 0 is the initial state. A state's edges begin at `first_edge` and are sorted by `symbol`.
    Its longest string has `length` symbols, and that string's first occurrence ends at `end`. The
    suffix `link` points to the state of its longest suffix that occurs at more positions.
    """

    first_edge: np.ndarray
    symbol: np.ndarray
    target: np.ndarray
    link: np.ndarray
    length: np.ndarray
    end: np.ndarray


def build_automaton(symbols: Iterable[int]) -> SuffixAutomaton:
    """Build the suffix automaton of unsigned 64-bit `symbols` in linear time."""
    edges, link, length, end = [{}], [-1], [0], [0]
    last = 0
    for position, symbol in enumerate(symbols, start=1):
        state, last = last, len(edges)
        edges.append({})
        link.append(0)
        length.append(position)
        end.append(position)
        while state >= 0 and symbol not in edges[state]:
            edges[state][symbol] = last
            state = link[state]
        if state < 0:
            continue
        next_state = edges[state][symbol]
        if length[next_state] == length[state] + 1:
            link[last] = next_state
            continue
        clone = len(edges)
        edges.append(edges[next_state].copy())
        link.append(link[next_state])
        length.append(length[state] + 1)
        end.append(end[next_state])
        link[next_state] = link[last] = clone
        while state >= 0 and edges[state][symbol] == next_state:
            edges[state][symbol] = clone
            state = link[state]

    out_degrees = np.fromiter(map(len, edges), np.int32)
    labels = np.fromiter(chain.from_iterable(edges), np.uint64)
    targets = np.fromiter(chain.from_iterable(map(dict.values, edges)), np.int32)
    order = np.lexsort((labels, np.repeat(np.arange(len(edges)), out_degrees)))
    first_edge = np.append(0, np.cumsum(out_degrees)).astype(np.int32)
    state_arrays = (np.array(column, np.int32) for column in (link, length, end))
    return SuffixAutomaton(first_edge, labels[order], targets[order], *state_arrays)


def find_maximal_matches(
    automaton: SuffixAutomaton, symbols: Iterable[int], min_length: int
) -> Iterator[tuple[int, int, int]]:
    """Yield matches of at least `min_length` symbols that cannot be extended in either direction.

    These are the local maxima of the matching statistics (the length of the longest match ending
    at each symbol). Each match is a tuple of its start in `symbols`, its start in the automaton's
    sequence, and its length.
    """
    first_edge, labels, targets, link, length, end = map(memoryview, automaton)
    state = match_length = 0
    # The trailing sentinel never matches, which flushes any match that reaches the end of input.
    for position, symbol in enumerate(chain(symbols, [-1])):
        prev_state, prev_length = state, match_length
        while True:
            edges_end = first_edge[state + 1]
            edge = bisect_left(labels, symbol, first_edge[state], edges_end)
            if edge < edges_end and labels[edge] == symbol:
                state = targets[edge]
                match_length = match_length + 1
                break
            if not state:
                break
            state = link[state]
            match_length = length[state]
        if match_length <= prev_length >= min_length:
            yield position - prev_length, end[prev_state] - prev_length, prev_length
