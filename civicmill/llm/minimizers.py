"""Split texts into segments by minimizer so that identical byte windows can be grouped.

A window's *minimizer* (``anchor``) is the lowest hash among its fixed-length substrings (Roberts et al.,
"Reducing storage requirements for biological sequence comparison", 2004). It depends only on the
window's contents, so identical windows have the same minimizer. Adjacent windows usually share a
minimizer, and each such run of windows is a *segment*.
"""

from typing import NamedTuple

import numpy as np

from civicmill.llm.arrays import count_true, hash64
from civicmill.llm.texts import BYTE_MASKS, TextBuffer, sliding_uint64_view

# Number of windows hashed per block, sized to fit the CPU cache. Also the maximum segment length.
BLOCK_WINDOWS = 1 << 15


class Segments(NamedTuple):
    """Runs of consecutive windows, stored as ranges of window start offsets in the text buffer.

    ``periodic`` flags segments whose minimizer repeats. Only these can contain duplicate windows.
    """

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    anchor: np.ndarray
    periodic: np.ndarray


def find_segments(texts: TextBuffer, window: int, slack: int) -> Segments | None:
    """Segment all windows that lie within a single text, using minimizers of ``window - slack`` bytes.

    If ``slack`` is 0, each window is its own segment. Returns None if the data is shorter than a window.
    """
    block_starts = range(0, len(texts.data) - window + 1, BLOCK_WINDOWS)
    blocks = [
        _block_segments(texts, block_start, window, slack)
        for block_start in block_starts
    ]
    return Segments(*map(np.concatenate, zip(*blocks))) if blocks else None


def _block_segments(
    texts: TextBuffer, block_start: int, window: int, slack: int
) -> Segments:
    hashes = _substring_hashes(
        texts.data[block_start : block_start + BLOCK_WINDOWS + window - 1],
        window - slack,
    )
    minimizers = _sliding_minimum(hashes, slack + 1)
    num_windows = len(minimizers)
    window_start_limits = texts.bounds[1:] - window + 1

    is_boundary = np.ones(num_windows + 1, bool)
    if slack:
        is_boundary[1:-1] = minimizers[1:] != minimizers[:-1]
    text_boundaries = np.concatenate([texts.bounds, window_start_limits]) - block_start
    is_boundary[
        text_boundaries[(text_boundaries > 0) & (text_boundaries < num_windows)]
    ] = True
    offsets = np.flatnonzero(is_boundary)
    minimizer_repeats = (hashes[:num_windows] == minimizers) & ~is_boundary[1:]

    starts = block_start + offsets[:-1]
    ends = block_start + offsets[1:]
    text_indices = np.searchsorted(texts.bounds, starts, "right") - 1
    segment_fields = (
        text_indices,
        starts,
        ends,
        minimizers[offsets[:-1]].view(np.int64),
        count_true(minimizer_repeats, offsets) > 0,
    )
    within_text = starts < window_start_limits[text_indices]
    return Segments(*(values[within_text] for values in segment_fields))


def _substring_hashes(data: bytes, length: int) -> np.ndarray:
    """Hash every substring of ``length`` bytes by iteratively combining the hashes of its two halves."""
    span = min(8, length)
    hashes = hash64(
        sliding_uint64_view(data)[: len(data) - span + 1] & BYTE_MASKS[span]
    )
    while step := min(span, length - span):
        hashes = (
            hashes[:-step] * (hash64(np.array([span], np.uint64))[0] | 1)
            + hashes[step:]
        )
        span += step
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while step := min(span, width - span):
        values = np.minimum(values[:-step], values[step:])
        span += step
    return values
