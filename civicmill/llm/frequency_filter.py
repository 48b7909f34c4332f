"""The log-frequency Bloom filter (Talbot and Osborne, "Smoothed Bloom filter language models", 2007).

A count is quantised to a *level*, 1 + floor(log(count)). The key is inserted once for each level
up to its own, and a lookup probes successive levels until the first miss. A level is therefore
never underestimated, and is overestimated by d with a probability of about 0.02 ** d.

All bits of an entry are in the same 64-bit word, so each probe needs only one memory access.

The high half of a 64-bit key selects its shard, so only the low half, its *fingerprint*, has to be
shuffled. In a shard of a million keys, fingerprint collisions add 0.0002 to the error probability.
"""

import numpy as np

from civicmill.llm.arrays import expand_indices, hash64, hash_to_bucket

BITS_PER_ENTRY = 10
BITS_SET_PER_ENTRY = 5


def quantise(counts: np.ndarray, base: float) -> np.ndarray:
    """Quantise each positive count to its logarithmic level."""
    return 1 + (np.log(counts) / np.log(base) + 1e-9).astype(np.int64)


def dequantise(max_level: int, base: float) -> np.ndarray:
    """Return the midpoint of the count range for each level from 0 to ``max_level``."""
    lower_bounds = np.ceil(base ** np.arange(max_level + 1.0))
    return np.concatenate([[0], (lower_bounds[:-1] + lower_bounds[1:] - 1) / 2])


def fingerprints(keys: np.ndarray) -> np.ndarray:
    """Return the low 32 bits of each key, which represent it within its shard."""
    return keys.astype(np.uint32)


def build_filter(keys: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """Build a filter sized to fit the given distinct keys, as an array of 64-bit words."""
    key_idx, level = expand_indices(levels)
    words = np.zeros(len(key_idx) * BITS_PER_ENTRY // 64 + 1, np.uint64)
    np.bitwise_or.at(words, *_word_index_and_mask(keys[key_idx], level, len(words)))
    return words


def probe_levels(
    words: np.ndarray, shard_bounds: np.ndarray, keys: np.ndarray, max_level: int
) -> np.ndarray:
    """Return each key's level, or 0 if absent. ``words`` holds one filter per shard, selected by ``hash_to_bucket``."""
    shard = hash_to_bucket(keys, len(shard_bounds) - 1)
    shard_starts = shard_bounds[shard]
    shard_sizes = np.diff(shard_bounds)[shard]
    levels = np.zeros(len(keys), np.uint16)
    active_idx = np.flatnonzero(shard_sizes)
    for level in range(max_level):
        word_idx, mask = _word_index_and_mask(
            keys[active_idx], level, shard_sizes[active_idx]
        )
        active_idx = active_idx[
            words[shard_starts[active_idx] + word_idx] & mask == mask
        ]
        levels[active_idx] += 1
    return levels


def _word_index_and_mask(
    keys: np.ndarray, level: np.ndarray | int, num_words: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray]:
    hashes = hash64(fingerprints(keys).astype(np.uint64), level + 1)
    mask = np.zeros(len(keys), np.uint64)
    for bit in range(BITS_SET_PER_ENTRY):
        mask |= np.uint64(1) << ((hashes >> 6 * bit) & 63)
    return hash_to_bucket(hashes, num_words), mask
