"""Detect benchmark contamination in documents with an Aho-Corasick automaton.

Texts are tokenised into words: runs of ASCII letters, digits and non-ASCII characters, with
A-Z lowercased. The automaton holds every word n-gram of every benchmark item and scans each
document once. Each word is encoded as two characters derived from its ID in the benchmark
vocabulary. This keeps the automaton small and maps each match position to a word index, and
from there to offsets in the original text.
"""

from collections import defaultdict
from collections.abc import Sequence
from itertools import chain, pairwise
from math import ceil, isqrt

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicmill.llm.arrays import (
    ranges_to_mask,
    lists,
    parent_indices,
    to_struct_array,
    find_true_runs,
)
from civicmill.llm.texts import (
    CONTINUATION_BYTES,
    TextBuffer,
    WordSpans,
    build_byte_class_table,
    make_text_udf,
)
from civicmill.sources.scratch import store, materialize_with_metrics

WORD_CHARACTER = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"
WORD_BYTES = build_byte_class_table(WORD_CHARACTER)

SPANS_SCHEMA = "array<struct<first_word: long, n_words: long, start: long, end: long>>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window: int = 10,
    automaton_words: int = 200_000,
) -> DataFrame:
    """Annotate each document with its n-gram overlap with a benchmark, using n-grams of ``window`` words.

    ``benchmark`` has an ``item_id`` and the text ``fields``, such as question and answer. A non-empty
    field shorter than the window counts as a single n-gram. The added columns are ``n_words``, ``n_hit``
    (words covered by a matching n-gram), ``contaminated``, the sorted ``item_ids`` as strings, and
    ``spans``: each run of matched words, with its ``start`` and ``end`` as code point offsets in ``text``.

    The benchmark's words are counted before it is broadcast. If there are more than ``automaton_words``
    (about 1.5 KB each), it is split into shards of about that size, with one pass over the documents per shard.

    Null or empty text has no words, and an empty benchmark matches nothing. Items with a null ID still
    match but aren't listed; duplicate items are listed once. Every row of ``docs`` is scanned independently
    and in full. Its other columns pass through, unless an added column of the same name replaces them.
    """
    text_col = F.explode(F.array(*fields)).alias("text")
    items = benchmark.select(F.col("item_id").cast("string"), text_col).distinct()
    word_count = F.sum(F.regexp_count(F.lower("text"), F.lit(f"{WORD_CHARACTER}+")))
    items, metrics = materialize_with_metrics(items, "items", words=word_count)
    num_shards = ceil((metrics["words"] or 1) / automaton_words)

    scanned = docs.withColumns(
        {
            "spans": F.array().cast(SPANS_SCHEMA),
            "item_ids": F.array().cast("array<string>"),
        }
    )
    for shard in range(num_shards):
        matches = _scan_for_matches(
            items.filter(F.pmod(F.xxhash64("item_id", "text"), num_shards) == shard),
            window,
        )
        item_ids = F.array_sort(F.array_union("item_ids", matches["item_ids"]))
        previous = store(scanned, "scanned") if shard else scanned
        scanned = previous.withColumns(
            {
                "n_words": matches["n_words"],
                "spans": matches["spans"],
                "item_ids": item_ids,
            }
        )
    matched_word_count = F.aggregate(
        "spans", F.lit(0).cast("long"), lambda acc, span: acc + span["n_words"]
    )
    return scanned.withColumns(
        {"n_hit": matched_word_count, "contaminated": F.size("spans") > 0}
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window: int = 10,
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination``, leaving all columns unchanged."""
    scanned = find_contamination(
        docs.select("text", F.struct("*").alias("row")), benchmark, fields, window
    )
    return scanned.filter(~F.col("contaminated")).select("row.*")


def _scan_for_matches(items: DataFrame, window: int) -> Column:
    """Return a struct column of the items' matches in ``text``, merged with the existing ``spans``."""
    broadcast_automaton = items.sparkSession.sparkContext.broadcast(
        _build_automaton(items.toArrow(), window)
    )

    def scan_batch(texts: TextBuffer, previous_spans: pa.ListArray) -> pa.StructArray:
        words = texts.lowered().words(WORD_BYTES)
        is_match, item_ids = _match_words(words, *broadcast_automaton.value)
        flat_spans = previous_spans.flatten()
        span_starts = (
            np.repeat(words.bounds[:-1], previous_spans.value_lengths())
            + flat_spans.field("first_word").to_numpy()
        )
        is_match |= ranges_to_mask(
            span_starts,
            span_starts + flat_spans.field("n_words").to_numpy(),
            len(words),
        )
        return to_struct_array(
            n_words=np.diff(words.bounds),
            spans=_build_match_spans(texts, words, is_match),
            item_ids=item_ids,
        )

    return make_text_udf(
        scan_batch, f"n_words long, spans {SPANS_SCHEMA}, item_ids array<string>"
    )("text", "spans")


def _build_automaton(
    items: pa.Table, window: int
) -> tuple[pa.Array, ahocorasick.Automaton]:
    """Build the items' vocabulary and an automaton that maps each n-gram to its word count and item IDs."""
    words = TextBuffer.of(items["text"]).lowered().words(WORD_BYTES)
    word_ids, vocabulary = words.numbered()
    encoded = _encode_word_ids(word_ids, len(vocabulary))
    items_by_pattern = defaultdict(set)
    for item_id, (item_start, item_end) in zip(
        items["item_id"].to_pylist(), pairwise(words.bounds.tolist())
    ):
        if length := min(window, item_end - item_start):
            for start in range(item_start, item_end - length + 1):
                items_by_pattern[encoded[2 * start : 2 * (start + length)]].add(item_id)
    automaton = ahocorasick.Automaton()
    for pattern, item_ids in items_by_pattern.items():
        automaton.add_word(pattern, (len(pattern) // 2, frozenset(item_ids - {None})))
    automaton.make_automaton()
    return vocabulary, automaton


def _encode_word_ids(word_ids: np.ndarray, max_id: int) -> str:
    """Encode each word ID as two characters from disjoint ranges, so that a match never starts mid-word."""
    base = isqrt(max_id) + 1
    code_units = np.stack([1 + word_ids // base, 1 + base + word_ids % base], axis=1)
    return code_units.astype("<u2").tobytes().decode("utf-16-le")


def _match_words(
    words: WordSpans, vocabulary: pa.Array, automaton: ahocorasick.Automaton
) -> tuple[np.ndarray, pa.Array]:
    """Return a mask of the matched words and the matching item IDs for each text."""
    unknown_id = len(vocabulary)
    word_ids = pc.index_in(words.strings(), vocabulary).fill_null(unknown_id).to_numpy()
    text_idx = parent_indices(words.bounds)
    is_match = np.zeros(len(words), bool)
    matches_by_text = [set() for _ in words.bounds[1:]]
    for last_char, (length, item_ids) in (
        automaton.iter(_encode_word_ids(word_ids, unknown_id)) if len(automaton) else ()
    ):
        last_word = last_char // 2
        first_word = last_word + 1 - length
        if first_word >= words.bounds[text_idx[last_word]]:
            is_match[first_word : last_word + 1] = True
            matches_by_text[text_idx[last_word]].add(item_ids)
    return is_match, pa.array(
        [list(set(chain(*matches))) for matches in matches_by_text],
        pa.list_(pa.string()),
    )


def _build_match_spans(
    texts: TextBuffer, words: WordSpans, is_match: np.ndarray
) -> pa.ListArray:
    run_starts, run_ends = find_true_runs(is_match, words.bounds)
    bounds = np.searchsorted(run_starts, words.bounds)
    text_idx = parent_indices(bounds)
    continuation_offsets = np.flatnonzero(texts.flags(CONTINUATION_BYTES))

    def to_code_point_offsets(byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)

    text_starts = to_code_point_offsets(texts.bounds[text_idx])
    spans = to_struct_array(
        first_word=run_starts - words.bounds[text_idx],
        n_words=run_ends - run_starts,
        start=to_code_point_offsets(words.starts[run_starts]) - text_starts,
        end=to_code_point_offsets(words.ends[run_ends - 1]) - text_starts,
    )
    return lists(spans, bounds)
