"""Tests for suffix arrays, longest previous factors, and repeated passage removal."""

import random
from hashlib import sha256
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from civicmill.llm import queries
from civicmill.llm.minimizers import find_segments
from civicmill.llm.repeated_passages import remove_repeated_passages
from civicmill.llm.suffix_arrays import longest_previous_factors, sort_suffixes
from civicmill.llm.texts import TextBuffer
from tests.comparing import written_plans
from tests.llm import brute_force, corpora
from tests.llm.corpora import (
    collect_by_key,
    documents,
    numbered,
    generate_text,
    collect_rows,
)


def run_passage_removal(spark, texts: list, **options) -> list[tuple[list, bytes]]:
    rows_by_id = collect_by_key(
        remove_repeated_passages(numbered(spark, texts), **options)
    )
    rows = (rows_by_id[doc_id] for doc_id in range(len(texts)))
    return [
        ([(span["start"], span["end"]) for span in row["spans"]], row["kept_bytes"])
        for row in rows
    ]


@settings(deadline=None, database=None)
@given(st.text("abé", min_size=1, max_size=40).map(str.encode), st.integers(1, 4))
def test_longest_previous_factors_match_brute_force(data, min_length):
    suffix_array, lcp = sort_suffixes(
        data + bytes(len(data)), np.arange(len(data)), len(data)
    )
    assert suffix_array.tolist() == sorted(
        range(len(data)), key=lambda start: data[start:]
    )
    factor_lengths = [
        max(
            (
                len(commonprefix([data[pos:], data[prev_pos:]]))
                for prev_pos in range(pos)
            ),
            default=0,
        )
        for pos in suffix_array
    ]
    assert longest_previous_factors(suffix_array, lcp, min_length).tolist() == [
        n * (n >= min_length) for n in factor_lengths
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab", max_size=40), max_size=5), st.integers(0, 11))
def test_segments_cover_each_window_once_and_equal_windows_share_an_anchor(
    strings, slack
):
    texts = TextBuffer.of(pa.array([*strings, "ab" * 20]))
    anchors = {}
    starts = []
    for _, first, last, anchor, periodic in zip(*find_segments(texts, 12, slack)):
        windows = [texts.data[start : start + 12] for start in range(first, last)]
        assert all(anchors.setdefault(window, anchor) == anchor for window in windows)
        assert periodic or len(set(windows)) == len(windows)
        starts.extend(range(first, last))
    assert starts == [
        pos
        for first, last in zip(texts.bounds, texts.bounds[1:])
        for pos in range(first, last - 11)
    ]


def test_keeps_first_occurrence_and_removes_later_duplicates(spark):
    texts = ["<abcde>", "[abcde] abcd", "uvwxy-uvwxy", "zzzzzzz", "ab", "cde"]
    actual = collect_by_key(
        remove_repeated_passages(numbered(spark, texts), min_bytes=5)
    )
    assert [actual[doc_id]["text"] for doc_id in range(6)] == [
        "<abcde>",
        "[] abcd",
        "uvwxy-",
        "z",
        "ab",
        "cde",
    ]


def test_keep_first_false_removes_all_occurrences_and_may_split_multibyte_characters(
    spark,
):
    actual = collect_by_key(
        remove_repeated_passages(
            numbered(spark, ["1abcdé", "2abcdè"]), min_bytes=5, keep_first=False
        )
    )
    assert [actual[0]["kept_bytes"], actual[1]["kept_bytes"], actual[0]["text"]] == [
        b"1\xa9",
        b"2\xa8",
        "1�",
    ]


@pytest.mark.parametrize("keep_first", [True, False])
def test_splitting_skewed_groups_does_not_change_result(spark, keep_first):
    rng = random.Random(0)
    passage = generate_text(0, 80)
    overlapping_texts = [
        f"{generate_text(n, 30)} {passage[: rng.choice([150, 198, 199, 400])]} {generate_text(-n - 500, 30)}"
        for n in range(1, 90)
    ]
    texts = [
        *overlapping_texts,
        *[generate_text(1000, 100)] * 40,
        *("=" * length for length in range(190, 260, 3)),
        "ab " * 15_000,
    ]
    rng.shuffle(texts)
    expected = brute_force.remove_repeated_spans(texts, 200, keep_first)
    assert (
        run_passage_removal(spark, texts, keep_first=keep_first, max_suffixes=150)
        == expected
    )
    assert run_passage_removal(spark, texts, keep_first=keep_first) == expected


def test_edge_case_texts_match_brute_force(spark, either_join):
    texts = [*corpora.EDGE_CASE_TEXTS, corpora.EDGE_CASE_TEXTS[-1][-300:]]
    assert run_passage_removal(spark, texts) == brute_force.remove_repeated_spans(
        texts, 200, keep_first=True
    )


def test_duplicate_rows_and_null_ids_count_as_later_occurrences(spark):
    rows = [
        (None, "first text"),
        (2, "first text"),
        (5, "other words"),
        (5, "other words"),
        (None, None),
    ]
    docs = corpora.with_conflicting_columns(documents(spark, rows))
    actual = [
        (str(row["doc_id"]), row["text"])
        for row in collect_rows(remove_repeated_passages(docs, min_bytes=8))
    ]
    assert sorted(actual) == [
        ("2", "first text"),
        ("5", ""),
        ("5", "other words"),
        ("None", ""),
        ("None", ""),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_search_scans_texts_twice_even_with_skewed_anchors(spark, tmp_path):
    path = str(tmp_path / "corpus")
    numbered(
        spark, [*[generate_text(0, 60)] * 30, *[generate_text(1, 60)] * 2]
    ).write.parquet(path)
    with written_plans() as writes:
        remove_repeated_passages(spark.read.parquet(path), max_suffixes=300)
    assert sum(plan.count("text:string") for _, plan in writes) == 2


def test_query_matches_brute_force(spark, corpus_dir, corpus_texts):
    actual = collect_by_key(queries.repeated_passages(spark, corpus_dir))
    expected = brute_force.remove_repeated_spans(
        list(corpus_texts.values()), 200, keep_first=False
    )
    assert actual.keys() == corpus_texts.keys()
    for (doc_id, text), (spans, kept_bytes) in zip(corpus_texts.items(), expected):
        size = len(text.encode())
        assert list(actual[doc_id].values()) == [
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        ]
