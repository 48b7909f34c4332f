"""Tests for the log-frequency Bloom filter, the n-gram model it stores, and the unigram baseline."""

import zlib
from collections import Counter
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from civicmill.llm import language_model, queries
from civicmill.llm.arrays import hash64
from civicmill.llm.frequency_filter import (
    build_filter,
    probe_levels,
    quantise,
    dequantise,
)
from civicmill.llm.language_model import (
    SmoothingConfig,
    train_language_model,
    with_scores,
)
from civicmill.llm.unigram_baseline import add_baseline_scores
from civicmill.session import temporary_settings
from tests.comparing import physical_plan, written_plans
from tests.llm import brute_force, corpora
from tests.llm.corpora import (
    collect_by_key,
    documents,
    numbered,
    generate_text,
    collect_rows,
)

END_TOKEN = None


def tokens(text: str | None) -> list:
    return [*brute_force.words(brute_force.lower(text)), END_TOKEN]


def expected_baseline(text: str | None, counts: Counter) -> dict:
    doc_tokens, total = tokens(text), counts.total()
    score = sum(
        log10((counts[token] + 1) / (total + len(counts) + 1)) for token in doc_tokens
    )
    n_known = sum(token in counts for token in doc_tokens)
    return {
        "n_tokens": len(doc_tokens),
        "n_known": n_known,
        "train_tokens": total,
        "base_score": pytest.approx(score),
    }


def reference_scores(
    texts: list[str], train_texts: list[str], order: int
) -> list[float]:
    """Score texts with a reference n-gram model that stores quantised counts in a dictionary."""
    exact_counts = Counter((token,) for text in train_texts for token in tokens(text))
    total = exact_counts.total()
    vocab_size = len(exact_counts)
    smoothing = SmoothingConfig()
    for size in range(2, order + 1):
        exact_counts.update(
            ngram
            for text in train_texts
            for ngram in brute_force.sliding_windows([END_TOKEN, *tokens(text)], size)
        )
    counts = Counter(
        {
            ngram: (3 * 2 ** (count.bit_length() - 1) - 1) / 2
            for ngram, count in exact_counts.items()
        }
    )

    def log_probability(prefix: tuple) -> float:
        probability = (counts[prefix[-1:]] + 1) / (total + vocab_size + 1)
        for size in range(2, min(order, len(prefix)) + 1):
            if context_count := counts[prefix[-size:-1]]:
                weight = (
                    smoothing.weight
                    * context_count
                    / (context_count + smoothing.half_trust)
                )
                probability = (
                    weight * counts[prefix[-size:]] / context_count
                    + (1 - weight) * probability
                )
        return log10(probability)

    sequences = ((END_TOKEN, *tokens(text)) for text in texts)
    return [
        sum(log_probability(sequence[:end]) for end in range(2, len(sequence) + 1))
        for sequence in sequences
    ]


def test_quantisation_levels_map_to_bucket_midpoints():
    assert quantise(np.array([1, 2, 3, 4, 7, 8, 1000]), 2).tolist() == [
        1,
        2,
        2,
        3,
        3,
        4,
        10,
    ]
    assert quantise(np.array([999, 1000]), 10).tolist() == [3, 4]
    assert dequantise(3, 2).tolist() == [0, 1, 2.5, 5.5]


def test_filter_never_underestimates_and_rarely_overestimates():
    keys = hash64(np.arange(40_000, dtype=np.uint64))
    levels = np.concatenate(
        [quantise(np.random.default_rng(0).zipf(2, 20_000), 2), np.zeros(20_000, int)]
    )
    filter_words = build_filter(keys[:20_000], levels[:20_000])
    errors = (
        probe_levels(filter_words, np.array([0, len(filter_words)]), keys, 40) - levels
    )
    assert (
        errors.min() == 0
        and (errors > 0).mean() < 0.025
        and (errors > 1).mean() < 0.001
    )


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_match_reference_within_false_positive_tolerance(spark, order):
    train_texts = [generate_text(seed % 20, 150, "ab") for seed in range(60)]
    texts = [
        train_texts[0],
        train_texts[1].upper(),
        generate_text(100, 150, "ab"),
        generate_text(101, 150, "abc"),
    ]
    scored = collect_by_key(
        with_scores(
            numbered(spark, texts),
            train_language_model(numbered(spark, train_texts), order),
        )
    )
    assert [scored[doc_id]["score"] for doc_id in range(4)] == pytest.approx(
        reference_scores(texts, train_texts, order), rel=0.02
    )


def test_word_order_affects_score(spark):
    text = generate_text(0, 200)
    model = train_language_model(numbered(spark, [text] * 30))
    scored = collect_by_key(
        with_scores(
            numbered(
                spark, [text, " ".join(reversed(text.split())), generate_text(1, 200)]
            ),
            model,
        )
    )
    assert scored[0]["score"] > scored[1]["score"] + 200 > scored[2]["score"] + 300


def test_sharded_scoring_matches_broadcast_on_edge_case_rows(spark, monkeypatch):
    monkeypatch.setattr(language_model, "SHARD_TEXT_BYTES", 200_000)
    monkeypatch.setattr(language_model, "RUN_NGRAMS", 1000)
    docs = corpora.with_conflicting_columns(
        documents(spark, corpora.make_edge_case_rows())
    ).withColumn("score", F.lit("replaced"))
    model = train_language_model(docs.filter("doc_id != 6"))
    broadcast_rows, sharded_rows = (
        collect_rows(with_scores(docs, model, max_broadcast_bytes=limit))
        for limit in (1 << 30, 0)
    )
    assert model.shape.shards > 5 and len(broadcast_rows) == len(
        corpora.make_edge_case_rows()
    )
    assert Counter(tuple(row.items()) for row in broadcast_rows) == Counter(
        tuple(row.items()) for row in sharded_rows
    )
    assert all(-1e7 < row["score"] < 0 for row in broadcast_rows)
    assert (
        len(
            {
                row["score"]
                for row in broadcast_rows
                if not brute_force.words(row["text"])
            }
        )
        == 1
    )
    corpora.assert_conflicting_columns_preserved(sharded_rows)


def test_sharded_scoring_shuffles_texts_once_without_materialising(spark):
    docs = numbered(spark, [generate_text(seed, 100) for seed in range(20)])
    model = train_language_model(docs)
    with written_plans() as writes, temporary_settings(
        spark, {"spark.sql.adaptive.enabled": "false"}
    ):
        plan = physical_plan(with_scores(docs, model, max_broadcast_bytes=0))
    assert (
        not writes
        and plan.count("hashpartitioning(block#") == 1
        and "ReusedExchange" in plan
    )


def test_sharded_scoring_preserves_passthrough_columns_of_varied_types(spark):
    extra_columns = {
        "seen": "timestamp_seconds(doc_id * 1000)",
        "tags": "map('id', array(doc_id, null))",
        "price": "cast(doc_id / 3 AS decimal(9, 2))",
        "nothing": "null",
    }
    docs = numbered(spark, ["a b", None, "b a"]).withColumns(
        {name: F.expr(expr) for name, expr in extra_columns.items()}
    )
    model = train_language_model(docs)
    with temporary_settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        broadcast_df, sharded_df = (
            with_scores(docs, model, max_broadcast_bytes=limit).sort("doc_id")
            for limit in (1 << 30, 0)
        )
        assert sharded_df.collect() == broadcast_df.collect()
    assert with_scores(docs.limit(0), model, max_broadcast_bytes=0).collect() == []


@pytest.mark.parametrize("max_frequent", [1, 50_000, 1 << 23])
def test_baseline_is_exact_for_any_vocabulary_split(spark, max_frequent):
    rows = corpora.make_edge_case_rows()
    docs = corpora.with_conflicting_columns(documents(spark, rows))
    counts = Counter(
        token for _, text, source in rows if source != "a" for token in tokens(text)
    )
    actual = collect_rows(
        add_baseline_scores(
            docs.withColumn("copy", F.col("text")),
            docs.filter("NOT source <=> 'a'"),
            max_frequent,
        )
    )
    assert len(actual) == len(rows)
    for row in actual:
        expected = expected_baseline(row["copy"], counts)
        assert {name: row[name] for name in expected} == expected
    corpora.assert_conflicting_columns_preserved(actual)


def test_empty_tables(spark):
    empty_df = documents(spark, [])
    docs = numbered(spark, ["some words"])
    model = train_language_model(empty_df)
    assert add_baseline_scores(with_scores(empty_df, model), empty_df).collect() == []
    (row,) = add_baseline_scores(with_scores(docs, model), empty_df).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score, row.score) == (
        3,
        0,
        0,
        0,
        0,
    )


def test_query_baseline_is_exact_and_model_outperforms_it_on_held_out_texts(
    spark, corpus_dir, corpus_texts
):
    actual = collect_by_key(queries.language_model_scores(spark, corpus_dir))
    held_out_ids = {
        doc_id for doc_id in corpus_texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    counts = Counter(
        token
        for doc_id in corpus_texts.keys() - held_out_ids
        for token in tokens(corpus_texts[doc_id])
    )
    assert actual.keys() == corpus_texts.keys()
    for doc_id, row in actual.items():
        expected = expected_baseline(corpus_texts[doc_id], counts) | {
            "held_out": doc_id in held_out_ids
        }
        assert {name: row[name] for name in expected} == expected
    assert (
        sum(
            actual[doc_id]["score"] - actual[doc_id]["base_score"]
            for doc_id in held_out_ids
        )
        > 0
    )
