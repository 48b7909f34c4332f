"""Weighted MinHash signatures (Christiani, "DartMinHash: Fast Sketching for Weighted Sets", 2020).

Each element's hash seeds a unit-rate Poisson process of points, called *darts*, in the (weight, rank)
plane. A dart hits a set if its weight is below the set's weight for that element. Each dart hashes
to one signature slot, which keeps the hit with the minimum rank. Two sets match in a slot with a
probability equal to their weighted Jaccard similarity.

Only darts that can have the minimum rank are generated, so a signature of length k for n elements
costs about n + k log k steps rather than n times k.
"""

from math import e, factorial, log
from typing import NamedTuple

import numpy as np

from civicmill.llm.arrays import expand_indices, hash64, hash_to_bucket

# Inverse CDF lookup table for Poisson(1): maps 12 random bits to the number of darts in a unit of area.
POISSON_DART_COUNTS = np.searchsorted(
    np.cumsum([1 / (e * factorial(n)) for n in range(12)]),
    (np.arange(4096) + 0.5) / 4096,
)


class WeightedSets(NamedTuple):
    """``count`` sets, flattened to one entry per element. Weights must be positive; weights near 1 are fastest."""

    count: int
    owner: np.ndarray
    element: np.ndarray
    weight: np.ndarray

    def totals(self) -> np.ndarray:
        return np.bincount(self.owner, self.weight, self.count)


def compute_signatures(
    sets: WeightedSets, num_hashes: int, seed: int = 0
) -> np.ndarray:
    """Return one row of ``num_hashes`` 64-bit values per set. An empty set has an all-zero signature."""
    total_weights = sets.totals()
    min_ranks = np.full(sets.count * num_hashes, np.inf)
    min_darts = np.zeros(sets.count * num_hashes, np.uint64)
    is_incomplete = total_weights > 0
    expected_hits = num_hashes * (log(num_hashes) + 2)
    while is_incomplete.any():
        active_entries = np.flatnonzero(is_incomplete[sets.owner])
        set_idx = sets.owner[active_entries]
        elements = hash64(sets.element[active_entries], seed)
        rank_limits = expected_hits / total_weights[set_idx]
        element_idx, ranks, darts = _throw_darts(
            elements, sets.weight[active_entries], rank_limits
        )
        slots = set_idx[element_idx] * num_hashes + hash_to_bucket(darts, num_hashes)
        np.minimum.at(min_ranks, slots, ranks)
        is_min = ranks == min_ranks[slots]
        min_darts[slots[is_min]] = darts[is_min]
        is_incomplete &= np.isinf(min_ranks).reshape(-1, num_hashes).any(axis=1)
        expected_hits *= 2
    return hash64(min_darts, 0).reshape(-1, num_hashes)


def _throw_darts(
    elements: np.ndarray, weights: np.ndarray, rank_limits: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the element index, rank and dart hash of every hit below its element's rank limit.

    Region r covers the weights from 2**r - 1 to 2**(r + 1) - 1 and is split along the rank axis into unit-area
    cells. A dart's low 24 bits give its rank offset within the cell, and the next 20 give its weight offset.
    """
    element_idx, region = expand_indices(
        np.ceil(np.log2(weights + 1.0)).astype(np.int64)
    )
    width = np.exp2(region)
    scaled_limits = rank_limits[element_idx] * width
    weight_fractions = (weights[element_idx] - (width - 1)) / width

    region_idx, cell = expand_indices(np.ceil(scaled_limits).astype(np.int64))
    cell_hash = hash64(hash64(elements[element_idx], region)[region_idx], cell)
    cell_idx, dart_idx = expand_indices(
        POISSON_DART_COUNTS[(cell_hash >> 52).view(np.int64)]
    )
    darts = hash64(cell_hash[cell_idx], dart_idx)
    region_idx = region_idx[cell_idx]
    scaled_ranks = cell[cell_idx] + (darts & 0xFFFFFF).view(np.int64) / 2**24
    weight_offsets = ((darts >> 24) & 0xFFFFF).view(np.int64) / 2**20

    hits = np.flatnonzero(
        (scaled_ranks < scaled_limits[region_idx])
        & (weight_offsets < weight_fractions[region_idx])
    )
    region_idx = region_idx[hits]
    return element_idx[region_idx], scaled_ranks[hits] / width[region_idx], darts[hits]
