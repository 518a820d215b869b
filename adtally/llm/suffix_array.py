"""A suffix array over one shard of word ids, with vectorised search for multiple patterns."""

import numpy as np

# Marks the end of a text and replaces words that appear in no pattern. It never matches.
SENTINEL = 0


class SuffixArray:
    """The sorted suffixes of `symbols`, which must end in `SENTINEL`.

    Search methods take arrays of starts and lengths, which define the patterns
    `query[start : start + length]`.
    """

    def __init__(self, symbols: np.ndarray):
        self.symbols = symbols
        self.order = _sort_suffixes(symbols)

    def longest_matches(
        self, query: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and one shard position of each pattern's longest matching prefix."""
        if not len(self.order):
            return np.zeros_like(starts), np.zeros_like(starts)
        insertion_points = self.bisect(query, starts, lengths)
        left = self.order[np.maximum(insertion_points - 1, 0)]
        right = self.order[np.minimum(insertion_points, len(self.order) - 1)]
        left_lcp = self._common(left, query, starts, lengths)
        right_lcp = self._common(right, query, starts, lengths)
        return np.maximum(left_lcp, right_lcp), np.where(
            left_lcp >= right_lcp, left, right
        )

    def bisect(
        self,
        query: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        past: bool = False,
    ) -> np.ndarray:
        """Binary search `order` for the range of suffixes that start with each pattern.

        Return the lower bounds, or the exclusive upper bounds if `past` is true.
        """
        low = np.zeros_like(starts)
        high = np.full_like(starts, len(self.order))
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            positions = self.order[middle]
            active_starts = starts[active]
            active_lengths = lengths[active]
            lcp = self._common(positions, query, active_starts, active_lengths)
            is_smaller = self.symbols[positions + lcp] < query.take(
                active_starts + lcp, mode="clip"
            )
            go_right = np.where(lcp == active_lengths, past, is_smaller)
            low[active[go_right]] = middle[go_right] + 1
            high[active[~go_right]] = middle[~go_right]
        return low

    def _common(
        self,
        positions: np.ndarray,
        query: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
    ) -> np.ndarray:
        common_prefix_lengths = np.zeros_like(starts)
        active, depth = np.arange(len(starts)), 0
        while len(active):
            active = active[
                self.symbols[positions[active] + depth] == query[starts[active] + depth]
            ]
            depth += 1
            common_prefix_lengths[active] = depth
            active = active[lengths[active] > depth]
        return common_prefix_lengths


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling, re-sorting only those that are still tied.

    Each sentinel has a unique rank, so ties never extend past one. Suffixes that start with a
    sentinel cannot match and are excluded.
    """
    size = len(symbols)
    order = np.flatnonzero(symbols != SENTINEL)
    rank = np.where(
        symbols != SENTINEL, symbols.astype(np.int64) + size, np.arange(size)
    )
    tied, prefix_length = np.arange(len(order)), 1
    while len(tied):
        positions = order[tied]
        keys = rank[positions] << 32 | rank[positions + prefix_length]
        sort_indices = np.argsort(keys)
        positions = positions[sort_indices]
        keys = keys[sort_indices]
        is_group_start = np.append(True, keys[1:] != keys[:-1])
        order[tied] = positions
        rank[positions] = size + np.maximum.accumulate(
            np.where(is_group_start, tied, 0)
        )
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        prefix_length *= 2
    return order
