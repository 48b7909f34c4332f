"""Exact per-document text counts and the derived ratios used by quality rules."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicmill.llm.arrays import (
    count_true,
    ranges_to_mask,
    parent_indices,
    pair_ids,
    to_struct_array,
    segment_sums,
)
from civicmill.llm.corpus import with_struct_fields
from civicmill.llm.texts import (
    CONTINUATION_BYTES,
    TextBuffer,
    WordSpans,
    build_byte_class_table,
    make_text_udf,
)

REPEAT_WINDOW = 3

CHARACTER_COUNTS = {
    "n_symbols": build_byte_class_table(r"[#*$%&|<>]"),
    "n_capitals": build_byte_class_table(r"[A-Z]"),
    "n_digits": build_byte_class_table(r"[0-9]"),
    "n_exclamations": build_byte_class_table(r"[!?]"),
}
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_top_word",
    *CHARACTER_COUNTS,
)

LINE_BYTES = build_byte_class_table(r"[^\n]")


def add_text_counts(docs: DataFrame) -> DataFrame:
    """Add ``COUNT_COLUMNS``, computed over the full ``text``. All counts are 0 for null or empty text.

    - ``word_chars``: number of code points in words
    - ``n_lines``, ``n_dup_lines``: non-blank lines, and how many of them duplicate an earlier line
    - ``n_repeat_words``: words covered by a trigram that occurs more than once in the text
    - ``n_top_word``: occurrences of the most frequent word
    """
    schema = ", ".join(f"{name} long" for name in COUNT_COLUMNS)
    return with_struct_fields(
        docs, make_text_udf(_compute_text_counts, schema)("text"), COUNT_COLUMNS
    )


def text_ratio_columns() -> dict[str, Column]:
    """Return length-normalized ratios of ``COUNT_COLUMNS``. A ratio is 0 when its denominator is 0."""

    def ratio(numerator: str, denominator: str) -> Column:
        return F.col(numerator) / F.greatest(denominator, F.lit(1))

    return {
        "symbol_share": ratio("n_symbols", "word_chars"),
        "capital_share": ratio("n_capitals", "word_chars"),
        "digit_share": ratio("n_digits", "word_chars"),
        "exclamations_per_word": ratio("n_exclamations", "n_words"),
        "repeated_word_share": ratio("n_repeat_words", "n_words"),
        "repeated_line_share": ratio("n_dup_lines", "n_lines"),
        "top_word_share": ratio("n_top_word", "n_words"),
        "word_length": ratio("word_chars", "n_words"),
        "words_per_line": ratio("n_words", "n_lines"),
    }


def _compute_text_counts(texts: TextBuffer) -> pa.StructArray:
    words = texts.words()
    word_ids = words.numbered()[0]
    text_indices = parent_indices(words.bounds)
    text_word_ids = pair_ids(text_indices, word_ids)
    top_word_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(
        top_word_counts, text_indices, np.bincount(text_word_ids)[text_word_ids]
    )
    line_counts, duplicate_line_counts = _count_lines(texts, words)
    return to_struct_array(
        n_words=np.diff(words.bounds),
        word_chars=segment_sums(words.ends - words.starts, words.bounds)
        - texts.count(CONTINUATION_BYTES),
        n_lines=line_counts,
        n_dup_lines=duplicate_line_counts,
        n_repeat_words=count_true(
            _repeated_ngram_mask(text_indices, word_ids, text_word_ids), words.bounds
        ),
        n_top_word=top_word_counts,
        **{
            name: texts.count(byte_class)
            for name, byte_class in CHARACTER_COUNTS.items()
        },
    )


def _repeated_ngram_mask(
    text_indices: np.ndarray, word_ids: np.ndarray, text_word_ids: np.ndarray
) -> np.ndarray:
    """Flag words in n-grams repeated within a text, extending by one word and pruning unique prefixes at each step."""
    starts = np.flatnonzero(
        text_indices[: 1 - REPEAT_WINDOW] == text_indices[REPEAT_WINDOW - 1 :]
    )
    ngram_ids = text_word_ids[starts]
    for offset in range(1, REPEAT_WINDOW):
        ngram_ids = pair_ids(ngram_ids, word_ids[starts + offset])
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    return ranges_to_mask(starts, starts + REPEAT_WINDOW, len(word_ids))


def _count_lines(texts: TextBuffer, words: WordSpans) -> tuple[np.ndarray, np.ndarray]:
    lines = texts.words(LINE_BYTES)
    has_word = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )
    is_duplicate = has_word.copy()
    is_duplicate[
        np.unique(
            pair_ids(parent_indices(lines.bounds), lines.numbered()[0]),
            return_index=True,
        )[1]
    ] = False
    return count_true(has_word, lines.bounds), count_true(is_duplicate, lines.bounds)
