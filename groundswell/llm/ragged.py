"""Helpers for ragged arrays: variable-length sequences stored in one flat array."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa


def batch_by_size[T](
    items: Iterable[T], limit: int, size_fn: Callable[[T], int] = len
) -> Iterator[list[T]]:
    """Yield consecutive batches, flushing each once its total size, plus one per item, reaches ``limit``."""
    batch, total_size = [], 0
    for item in items:
        batch.append(item)
        total_size += size_fn(item) + 1
        if total_size >= limit:
            yield batch
            batch, total_size = [], 0
    if batch:
        yield batch


def values_of(column: pa.Array) -> Iterator:
    """Lazily convert an Arrow column's values to Python objects."""
    return (value.as_py() for value in column)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the sum of each sequence, or 0 if it is empty."""
    return np.diff(lengths_to_offsets(values)[lengths_to_offsets(lengths)])


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and sequence lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )
