"""Tests for the subword embedding classifier."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from civicmill.llm import queries
from civicmill.llm.subword_classifier import (
    TrainingConfig,
    train_classifier,
    with_probabilities,
)
from tests.llm import corpora
from tests.llm.corpora import (
    collect_by_key,
    documents,
    numbered,
    generate_text,
    collect_rows,
)

SUFFIXES = ("ung", "ción", "ment")
SMALL_TRAINING_CONFIG = TrainingConfig(
    classes=3, buckets=1 << 14, examples_per_task=30, rounds=2, steps_per_round=400
)


def text_with_ending(seed: int) -> str:
    """Generate text of mostly unseen words, so only their suffix identifies the class."""
    return " ".join(
        word + SUFFIXES[seed % 3] for word in generate_text(seed, 11).split()
    )


@pytest.fixture(scope="module")
def examples(spark):
    labels = spark.range(90).selectExpr("id AS doc_id", "id % 3 AS ending")
    return numbered(spark, list(map(text_with_ending, range(90)))), labels


@pytest.fixture(scope="module")
def model(examples):
    return train_classifier(*examples, "ending", SMALL_TRAINING_CONFIG)


def test_character_ngrams_generalise_to_unseen_words(spark, model):
    actual = collect_by_key(
        with_probabilities(
            numbered(spark, list(map(text_with_ending, range(300, 360)))), model
        )
    )
    assert all(
        np.argmax(row["probabilities"]) == doc_id % 3 for doc_id, row in actual.items()
    )


def test_training_ignores_partitioning_and_invalid_labels(spark, examples, model):
    docs, labels = examples
    invalid_labels = spark.createDataFrame(
        [(0, 0), (0, 2), (1, None), (2, -1), (None, 1), (500, 1)], "id long, label long"
    )
    retrained_model = train_classifier(
        corpora.with_conflicting_columns(docs).repartition(7),
        labels.union(invalid_labels),
        "ending",
        SMALL_TRAINING_CONFIG,
    )
    assert all(
        np.array_equal(*param_pair) for param_pair in zip(retrained_model, model)
    )


def test_edge_case_rows_get_valid_probabilities(spark, model):
    docs = corpora.with_conflicting_columns(
        documents(spark, corpora.make_edge_case_rows())
    ).withColumn("probabilities", F.lit(0))
    rows = collect_rows(with_probabilities(docs, model))
    bias_softmax = np.exp(model.bias) / np.exp(model.bias).sum()
    assert len(rows) == len(corpora.make_edge_case_rows())
    assert all(
        sum(row["probabilities"]) == pytest.approx(1) and min(row["probabilities"]) >= 0
        for row in rows
    )
    assert all(
        row["probabilities"] == pytest.approx(bias_softmax, abs=1e-6)
        for row in rows
        if not row["text"]
    )
    assert (
        len(
            {
                tuple(row["probabilities"])
                for row in rows
                if row["text"] == generate_text(50, 80)
            }
        )
        == 1
    )
    corpora.assert_conflicting_columns_preserved(rows)


def test_training_handles_edge_case_rows(spark):
    labels = spark.range(60).selectExpr("id AS doc_id", "id % 3 AS ending")
    model = train_classifier(
        documents(spark, corpora.make_edge_case_rows()),
        labels,
        "ending",
        SMALL_TRAINING_CONFIG,
    )
    assert all(np.isfinite(param).all() for param in model) and model.embeddings.any()


def test_empty_input_returns_uniform_probabilities_and_no_rows(spark):
    empty_df = documents(spark, [])
    model = train_classifier(
        empty_df, spark.createDataFrame([], "doc_id long, quality int"), "quality"
    )
    assert with_probabilities(empty_df, model).collect() == []
    assert with_probabilities(
        numbered(spark, ["some words"]), model
    ).first().probabilities == [0.5, 0.5]


def test_query_is_accurate_on_held_out_labels(
    spark, corpus_dir, corpus_texts, corpus_quality
):
    actual = collect_by_key(queries.quality_scores(spark, corpus_dir))
    assert actual.keys() == corpus_texts.keys()
    for doc_id, row in actual.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
    for quality in (0, 1):
        held_out_rows = [
            actual[doc_id]
            for doc_id, label in corpus_quality.items()
            if label == quality and actual[doc_id]["held_out"]
        ]
        assert (
            len(held_out_rows) >= 5
            and np.mean([row["predicted"] == quality for row in held_out_rows]) >= 0.9
        )


def test_held_out_labels_and_metadata_columns_do_not_leak_into_scores(
    spark, data_root, tmp_path
):
    source_dir = str(data_root / "sf0.001")
    docs, labels = (
        queries.read_table(spark, source_dir, table)
        for table in ("documents", "labels")
    )
    flipped_quality = F.expr(
        "if(crc32(CAST(doc_id AS STRING)) % 5 = 0, 1 - quality, quality)"
    )
    labels.withColumn("quality", flipped_quality).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    docs.drop("lang", "source").write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_by_key(
        queries.quality_scores(spark, str(tmp_path))
    ) == collect_by_key(queries.quality_scores(spark, source_dir))
