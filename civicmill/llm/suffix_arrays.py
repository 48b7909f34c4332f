"""Suffix arrays and longest previous factors (LPF) for the suffixes assigned to a single task."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view


def sort_suffixes(
    data: bytes, starts: np.ndarray, prefix_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by their first ``prefix_length`` bytes. Each must be at least that long.

    Returns the suffix array, as indices into ``starts``, and the longest common prefix (LCP)
    length between each suffix and its predecessor.
    """
    prefixes = sliding_window_view(np.frombuffer(data, np.uint8), prefix_length)[starts]
    sort_keys = pa.Array.from_buffers(
        pa.binary(prefix_length), len(starts), [None, pa.py_buffer(prefixes)]
    )
    suffix_array = pc.sort_indices(sort_keys).to_numpy().astype(np.int64)
    sorted_prefixes = prefixes[suffix_array]
    mismatches = sorted_prefixes[1:] != sorted_prefixes[:-1]
    first_mismatch = mismatches.argmax(axis=1)
    lcp = np.where(
        mismatches[np.arange(len(mismatches)), first_mismatch],
        first_mismatch,
        prefix_length,
    )
    return suffix_array, np.concatenate([[0], lcp])


def longest_previous_factors(
    suffix_array: np.ndarray, lcp: np.ndarray, min_length: int = 1
) -> np.ndarray:
    """Return the length of each suffix's longest earlier match, in suffix order, or 0 if below ``min_length``.

    The longest match is with the nearest suffix on either side in that order that has a smaller position
    (Crochemore and Ilie, "Computing Longest Previous Factor in linear time and applications", 2008).
    """
    next_lcp = np.append(lcp[1:], 0)
    left_lengths = _match_with_previous_smaller(suffix_array, lcp, min_length)
    right_lengths = _match_with_previous_smaller(
        suffix_array[::-1], next_lcp[::-1], min_length
    )[::-1]
    return np.maximum(left_lengths, right_lengths)


def _match_with_previous_smaller(
    suffix_array: np.ndarray, lcp: np.ndarray, min_length: int
) -> np.ndarray:
    """Compute each suffix's LCP with the nearest preceding one at a smaller position, by vectorised pointer jumping."""
    prev_idx = np.arange(len(suffix_array)) - 1
    match_lengths = lcp.copy()
    active = np.flatnonzero(match_lengths >= min_length)
    while len(active := active[suffix_array[prev_idx[active]] > suffix_array[active]]):
        skipped = prev_idx[active]
        match_lengths[active] = np.minimum(
            match_lengths[active], match_lengths[skipped]
        )
        prev_idx[active] = prev_idx[skipped]
        active = active[match_lengths[active] >= min_length]
    return np.where(match_lengths >= min_length, match_lengths, 0)
