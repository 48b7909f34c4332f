"""NumPy helpers for ragged arrays: many short sequences concatenated into one flat array.

``bounds`` always holds n + 1 offsets for n sequences: sequence i is ``bounds[i]:bounds[i + 1]``.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GAMMA = np.uint64(0x9E3779B97F4A7C15)
MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def hash64(values: np.ndarray, salt: np.ndarray | int = 1) -> np.ndarray:
    """Return a salted 64-bit hash of each unsigned value."""
    mixed = values + np.multiply(np.asarray(salt).astype(np.uint64, copy=False), GAMMA)
    mixed ^= mixed >> 30
    mixed *= MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def hash_to_bucket(hashes: np.ndarray, num_buckets: np.ndarray | int) -> np.ndarray:
    """Map 64-bit hashes uniformly onto ``range(num_buckets)``, preserving their order."""
    return (((hashes >> 32) * np.asarray(num_buckets).astype(np.uint64)) >> 32).view(
        np.int64
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def expand_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand sequence lengths into each element's sequence index and its position within that sequence."""
    bounds = lengths_to_offsets(lengths)
    parents = parent_indices(bounds)
    return parents, np.arange(len(parents)) - bounds[parents]


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each sequence independently, so that its neighbours can't affect floating-point rounding."""
    totals = np.zeros(len(bounds) - 1, values.dtype)
    non_empty = np.diff(bounds) > 0
    totals[non_empty] = np.add.reduceat(values, bounds[:-1][non_empty])
    return totals


def count_true(mask: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Count the true values in each sequence."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), bounds))


def find_true_runs(
    mask: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of maximal runs of true values, split at sequence boundaries."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[bounds] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def ranges_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` that is true inside any of the half-open ranges."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:-1]
        > 0
    )


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def dense_ids(values: np.ndarray) -> np.ndarray:
    """Encode values as dense zero-based IDs, in order of first appearance."""
    return pd.factorize(values)[0]


def pair_ids(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Encode pairs of integers as dense IDs. Both integers must be below 2**31."""
    return dense_ids(hash64(((left.astype(np.int64) << 32) | right).view(np.uint64)))


def batch_slices(sizes: np.ndarray, batch_size: int) -> Iterator[slice]:
    """Split items into consecutive batches that exceed ``batch_size`` by less than the size of their last item."""
    bounds = run_offsets(lengths_to_offsets(sizes)[:-1] // batch_size)
    return (slice(start, end) for start, end in pairwise(bounds.tolist()))


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def lists(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per sequence."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def blobs(values: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array with the raw bytes of each sequence."""
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(values.tobytes())]
    )
