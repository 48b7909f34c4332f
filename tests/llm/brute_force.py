"""Brute-force reference implementations of the operators."""

import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from itertools import combinations, groupby


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def sliding_windows(items: Sequence, size: int) -> list[tuple]:
    return [
        tuple(items[start : start + size]) for start in range(len(items) - size + 1)
    ]


def find_true_runs(flags: Sequence) -> list[tuple[int, int]]:
    """Return the start and exclusive end of every maximal run of truthy flags."""
    runs, start = [], 0
    for flag, run in groupby(flags):
        end = start + len(list(run))
        if flag:
            runs.append((start, end))
        start = end
    return runs


def text_counts(text: str | None) -> dict:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = sliding_windows(tokens, 3)
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(tokens) < 50
        or 100 * len(repeated_positions) > 50 * len(tokens),
    }


def shingles(text: str | None) -> Counter:
    tokens = words(lower(text))
    return Counter(sliding_windows(tokens, 5) or [tuple(tokens)])


def weighted_jaccard(left: Counter, right: Counter) -> float:
    intersection_size = (left & right).total()
    return intersection_size / (left.total() + right.total() - intersection_size)


def find_duplicate_clusters(texts: dict[int, str | None]) -> dict[int, int]:
    """Map each ID to the lowest ID in its near-duplicate cluster, comparing all pairs that share a shingle."""
    shingles_by_id = {doc_id: shingles(text) for doc_id, text in texts.items()}
    ids_by_shingle = defaultdict(list)
    for doc_id, doc_shingles in shingles_by_id.items():
        for shingle in doc_shingles:
            ids_by_shingle[shingle].append(doc_id)
    clusters = {doc_id: doc_id for doc_id in texts}
    for left, right in {
        pair
        for ids in set(map(tuple, ids_by_shingle.values()))
        for pair in combinations(ids, 2)
    }:
        if (
            clusters[left] != clusters[right]
            and weighted_jaccard(shingles_by_id[left], shingles_by_id[right]) >= 0.8
        ):
            min_id, max_id = sorted([clusters[left], clusters[right]])
            clusters = {
                doc_id: min_id if cluster_id == max_id else cluster_id
                for doc_id, cluster_id in clusters.items()
            }
    return clusters


BENCHMARK_WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def index_benchmark_ngrams(items: Sequence[tuple]) -> dict[tuple, set]:
    ngram_index = defaultdict(set)
    for item_id, text in items:
        if tokens := BENCHMARK_WORD_PATTERN.findall(lower(text)):
            for ngram in sliding_windows(tokens, 10) or [tuple(tokens)]:
                ngram_index[ngram].add(item_id)
    return dict(ngram_index)


def measure_contamination(text: str | None, ngram_index: dict[tuple, set]) -> dict:
    word_matches = list(BENCHMARK_WORD_PATTERN.finditer(lower(text)))
    is_hit, item_ids = [False] * len(word_matches), set()
    for size in set(map(len, ngram_index)):
        for start, ngram in enumerate(
            sliding_windows([match[0] for match in word_matches], size)
        ):
            if ngram in ngram_index:
                is_hit[start : start + size] = [True] * size
                item_ids |= ngram_index[ngram]
    spans = [
        {
            "first_word": start,
            "n_words": end - start,
            "start": word_matches[start].start(),
            "end": word_matches[end - 1].end(),
        }
        for start, end in find_true_runs(is_hit)
    ]
    sorted_item_ids = sorted(str(item_id) for item_id in item_ids - {None})
    return {
        "n_words": len(word_matches),
        "n_hit": sum(is_hit),
        "contaminated": any(is_hit),
        "item_ids": sorted_item_ids,
        "spans": spans,
    }


def remove_repeated_spans(
    texts: Sequence[str | None], window_size: int, keep_first: bool
) -> list[tuple[list, bytes]]:
    """Return the removed spans and the remaining bytes of each text."""
    encoded_texts = [(text or "").encode() for text in texts]
    hash_counts = Counter(
        hash(data[start : start + window_size])
        for data in encoded_texts
        for start in range(len(data) - window_size + 1)
    )
    seen, results = set(), []
    for data in encoded_texts:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if hash_counts[window_hash := hash(data[start : start + window_size])] > 1:
                if window_hash in seen or not keep_first:
                    removal_mask[start : start + window_size] = b"\1" * window_size
                seen.add(window_hash)
        results.append(
            (
                find_true_runs(removal_mask),
                bytes(
                    byte
                    for byte, is_removed in zip(data, removal_mask)
                    if not is_removed
                ),
            )
        )
    return results
