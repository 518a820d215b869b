"""Helpers for processing Arrow batches in Python workers."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def values(column: pa.Array) -> Iterator:
    """Iterate lazily over a column, converting one value at a time to a Python object."""
    return (value.as_py() for value in column)


def slices_by_size(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Split `texts` into slices of about `target_bytes`, exceeding it by at most one text."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    slice_ids = (np.cumsum(lengths) - lengths) // target_bytes
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def concat_ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, stop)` into a single array."""
    sizes = stops - starts
    return np.arange(sizes.sum()) + np.repeat(stops - np.cumsum(sizes), sizes)
