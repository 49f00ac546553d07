"""NumPy and Arrow helpers for the work inside a task."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Working arrays take some tens of bytes per byte of text, so batches are handled in slices of this size.
SLICE_BYTES = 4 << 20


def iter_text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Cut rows into runs of at most ``max_bytes`` of text plus one row. No text is ever cut."""
    sizes = pc.binary_length(texts).to_numpy()
    for start, end in pairwise(
        find_run_offsets(lengths_to_offsets(sizes)[:-1] // max_bytes).tolist()
    ):
        yield slice(start, end)
    # Workers are reused, and Arrow would keep the slices' freed memory through the steps that follow.
    pa.default_memory_pool().release_unused()


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The batches of a task, cut by the size of their ``text`` column."""
    for batch in batches:
        for rows in iter_text_slices(batch["text"], max_bytes):
            yield batch[rows]


def null_if_empty(texts: pa.Array) -> pa.Array:
    """Splitting null gives no parts, whereas an empty text would give one."""
    # Arrow's if_else garbles sliced string arrays when one branch is a constant.
    return texts.take(
        pa.array(np.arange(len(texts)), mask=pc.binary_length(texts).to_numpy() == 0)
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of consecutive runs starts, followed by where the last one ends."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """The offsets of the runs of equal neighbours."""
    is_bound = np.ones(len(values) + 1, bool)
    is_bound[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_bound)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ranges ``start .. start + length - 1``, one after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Consecutive runs of values as an Arrow list column."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def binaries_of(values: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """The bytes of consecutive runs of values as an Arrow binary column."""
    offsets = pa.array(lengths_to_offsets(lengths) * values.itemsize, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, offsets.buffers()[1], pa.py_buffer(values)]
    )


def factorize(values: np.ndarray) -> np.ndarray:
    """Number the distinct values from 0, in the order in which they first appear."""
    return pa.array(values).dictionary_encode().indices.to_numpy()


def first_occurrence(values: np.ndarray) -> np.ndarray:
    """For each value, the index of the first one that equals it."""
    codes = factorize(values)
    return find_run_offsets(np.maximum.accumulate(codes))[codes]


def splitmix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """A pseudo-random permutation of the 64-bit integers: the SplitMix64 finaliser."""
    mixed = values.astype(np.uint64) + np.uint64(
        (seed + 1) * 0x9E3779B97F4A7C15 % 2**64
    )
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)
