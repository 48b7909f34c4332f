"""Weighted word-shingle sets and exact weighted Jaccard similarity."""

import numpy as np

from civicmill.llm.arrays import dense_ids, expand_indices, hash64
from civicmill.llm.dart_minhash import WeightedSets
from civicmill.llm.ngrams import extend
from civicmill.llm.texts import TextBuffer

# Maximum cells per block in the matrix multiplication that counts shared shingles.
MATRIX_CELLS = 1 << 22


def build_shingle_sets(texts: TextBuffer, size: int) -> WeightedSets:
    """Build each text's set of ASCII-lowercased ``size``-word shingles, weighted by occurrence count.

    A text with fewer than ``size`` words yields one shingle, or none if it has no words.
    """
    words = texts.lowered().words()
    hashes = words.hashes()
    word_counts = np.diff(words.bounds)
    text_idx, offsets = expand_indices(
        np.maximum(word_counts - size + 1, word_counts > 0)
    )
    starts = words.bounds[text_idx] + offsets
    ends = words.bounds[text_idx + 1]
    shingles = hashes[starts]
    for step in range(1, size):
        shingles = extend(
            shingles, hashes.take(starts + step, mode="clip") * (starts + step < ends)
        )
    entry_ids = dense_ids(hash64(shingles, text_idx))
    weights = np.bincount(entry_ids)
    unique_idx = np.empty(len(weights), np.int64)
    unique_idx[entry_ids] = np.arange(len(entry_ids))
    return WeightedSets(len(texts), text_idx[unique_idx], shingles[unique_idx], weights)


def pairwise_weighted_jaccard(sets: WeightedSets) -> np.ndarray:
    """Compute the weighted Jaccard similarity matrix for a small number of sets with integer weights.

    An element of weight w is expanded into w distinct elements, so the sum of minima becomes an intersection size.
    """
    entry_idx, copy_idx = expand_indices(sets.weight)
    col_idx = dense_ids(hash64(sets.element[entry_idx], copy_idx))
    is_shared = np.bincount(col_idx)[col_idx] > 1
    row_idx = sets.owner[entry_idx][is_shared]
    col_idx = dense_ids(col_idx[is_shared])
    intersection = np.zeros((sets.count, sets.count))
    num_cols = col_idx.max(initial=-1) + 1
    block_width = MATRIX_CELLS // sets.count
    for start in range(0, num_cols, block_width):
        in_block = (col_idx >= start) & (col_idx < start + block_width)
        incidence = np.zeros(
            (sets.count, min(block_width, num_cols - start)), np.float32
        )
        incidence[row_idx[in_block], col_idx[in_block] - start] = 1
        intersection += incidence @ incidence.T
    totals = sets.totals()
    return intersection / np.maximum(totals[:, None] + totals - intersection, 1)
