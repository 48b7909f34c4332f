"""Tests for detecting benchmark contamination in documents."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from civicmill.llm import queries
from civicmill.llm.decontamination import drop_contaminated, find_contamination
from tests.comparing import physical_plan
from tests.llm import brute_force, corpora
from tests.llm.corpora import (
    collect_by_key,
    documents,
    numbered,
    generate_text,
    collect_rows,
)

TWELVE_WORDS = "one two three four five six seven eight nine ten eleven twelve"


def make_benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def test_matching_ignores_case_and_punctuation_and_returns_original_offsets(spark):
    passage = "TWO, three -- four\nfive... Six (seven) eight_nine TEN eleven"
    text = f"Ünïcödé 🙂 first: {passage}? And on."
    (row,) = find_contamination(
        numbered(spark, [text]),
        make_benchmark(spark, [(10, TWELVE_WORDS), (9, TWELVE_WORDS)]),
    ).collect()
    (span,) = row.spans
    assert (row.n_words, row.n_hit, row.item_ids, span.first_word) == (
        15,
        10,
        ["10", "9"],
        3,
    )
    assert text[span.start : span.end] == passage


def test_short_overlaps_partial_words_and_cross_document_ngrams_do_not_match(spark):
    words = TWELVE_WORDS.split()
    texts = [
        " ".join(words[:9]),
        " ".join(words[9:]),
        f"some{' '.join(words[:10])}",
        "a shorter item",
        "ÉCOLE",
    ]
    docs = spark.createDataFrame(
        list(enumerate(texts)), "doc_id long, text string"
    ).coalesce(1)
    assert (
        drop_contaminated(
            docs,
            make_benchmark(spark, [(1, TWELVE_WORDS), (2, "a short"), (3, "école")]),
        ).count()
        == 5
    )


def test_question_and_answer_fields_are_matched_separately(spark):
    items = spark.createDataFrame(
        [("q1", TWELVE_WORDS, "the answer")],
        "item_id string, question string, answer string",
    )
    docs = numbered(spark, [TWELVE_WORDS, "This is THE answer.", "twelve the"])
    rows_by_id = collect_by_key(
        find_contamination(docs, items, fields=["question", "answer"])
    )
    assert [rows_by_id[doc_id]["n_hit"] for doc_id in range(3)] == [12, 2, 0]


@pytest.mark.parametrize("automaton_words", [200_000, 40])
def test_edge_cases_match_brute_force_in_single_and_multiple_passes(
    spark, automaton_words
):
    long_doc_words = corpora.EDGE_CASE_TEXTS[-1].split()
    short_doc_words = generate_text(50, 80).split()
    items = [
        (1, " ".join(long_doc_words[-30:])),
        (2, " ".join(short_doc_words[:25])),
        (3, " ".join(short_doc_words[12:40])),
        (4, "a a"),
        (4, "a a"),
    ]
    items += [(5, None), (6, "?!"), (None, "漢字"), (7, "two WORDS")]
    docs = corpora.with_conflicting_columns(
        documents(spark, corpora.make_edge_case_rows())
    ).withColumn("spans", F.lit("replaced"))
    rows = collect_rows(
        find_contamination(
            docs, make_benchmark(spark, items), automaton_words=automaton_words
        )
    )
    assert (
        len(rows) == len(corpora.make_edge_case_rows())
        and sum(row["contaminated"] for row in rows) == 6
    )
    for row in rows:
        expected = brute_force.measure_contamination(
            row["text"], brute_force.index_benchmark_ngrams(items)
        )
        assert {name: row[name] for name in expected} == expected
    corpora.assert_conflicting_columns_preserved(rows)


def test_handles_empty_documents_and_empty_benchmark(spark):
    assert (
        find_contamination(
            documents(spark, []), make_benchmark(spark, [(1, TWELVE_WORDS)])
        ).collect()
        == []
    )
    (row,) = find_contamination(
        numbered(spark, [TWELVE_WORDS]), make_benchmark(spark, [])
    ).collect()
    assert (row.n_words, row.n_hit, row.item_ids) == (12, 0, [])


def test_query_scans_once_and_matches_brute_force(spark, corpus_dir, corpus_texts):
    result = queries.benchmark_contamination(spark, corpus_dir)
    plan = physical_plan(result, "simple")
    assert "Exchange" not in plan and plan.count("over_texts(") == 1
    items = [
        (item["item_id"], item["text"])
        for item in corpora.read_rows(corpus_dir, "benchmark")
    ]
    rows_by_id = collect_by_key(result)
    ngram_index = brute_force.index_benchmark_ngrams(items)
    assert rows_by_id.keys() == corpus_texts.keys() and any(
        row["contaminated"] for row in rows_by_id.values()
    )
    for doc_id, row in rows_by_id.items():
        expected = brute_force.measure_contamination(corpus_texts[doc_id], ngram_index)
        assert all(
            row[name] == expected[name] for name in ("n_words", "n_hit", "contaminated")
        )
        assert row["n_items"] == len(expected["item_ids"])
        assert (
            row["items_sha256"]
            == sha256(",".join(expected["item_ids"]).encode()).hexdigest()
        )
