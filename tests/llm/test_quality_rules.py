"""Tests for text statistics, decision lists and rule-based quality filtering."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from civicmill.llm import queries
from civicmill.llm.decision_list import (
    DecisionList,
    Rule,
    Threshold,
    learn_decision_list,
)
from civicmill.llm.quality_rules import (
    drop_low_quality,
    apply_quality_rules,
    learn_quality_rules,
)
from tests.comparing import physical_plan
from tests.llm import brute_force, corpora
from tests.llm.corpora import (
    collect_by_key,
    documents,
    numbered,
    generate_text,
    collect_rows,
)

EMPTY_DECISION_LIST = DecisionList((), 1)


def predict_labels(rules: DecisionList, examples: pd.DataFrame) -> np.ndarray:
    return np.select(
        [rule.holds(examples) for rule in rules.rules],
        [rule.label for rule in rules.rules],
        rules.default,
    )


def make_synthetic_examples(seed: int) -> pd.DataFrame:
    examples = pd.DataFrame(
        np.random.default_rng(seed).random((3000, 4)), columns=list("abcd")
    )
    return examples.assign(
        label=np.select(
            [(examples.a > 0.7) & (examples.b <= 0.4), examples.c > 0.9], [0, 2], 1
        )
    )


def test_sequential_covering_recovers_true_rules_despite_label_noise():
    noisy_train = make_synthetic_examples(0)
    held_out = make_synthetic_examples(1)
    noisy_train.loc[::40, "label"] = (noisy_train["label"][::40] + 1) % 3
    rules = learn_decision_list(noisy_train, default=1)
    assert (predict_labels(rules, held_out) == held_out["label"]).mean() > 0.98
    assert sum(len(rule.thresholds) for rule in rules.rules) <= 15


def test_threshold_is_midpoint_between_classes():
    examples = pd.DataFrame(
        {"noise": [1.0] * 12, "x": [0.1] * 6 + [0.5] * 6, "label": [1] * 6 + [0] * 6}
    )
    assert (
        str(learn_decision_list(examples, default=1)) == "WHEN x > 0.3 THEN 0\nELSE 1"
    )


def test_prefers_two_wide_margin_rules_to_one_narrow_margin_rule():
    positives = [
        {"narrow": 4 + step / 20, "one": 0.0, "other": 0.0, "label": 1}
        for step in range(20)
    ]
    negatives = [
        {"narrow": 5.0, "one": value, "other": 1 - value, "label": 0}
        for value in [0.0, 1.0] * 6
    ]
    assert set(
        map(
            str,
            learn_decision_list(pd.DataFrame(positives + negatives), default=1).rules,
        )
    ) == {"one > 0.5", "other > 0.5"}


@pytest.mark.parametrize("labels", [[], [1] * 6, [0] * 6, [0, 1] * 3])
def test_non_separable_examples_produce_no_rules(labels):
    assert (
        learn_decision_list(
            pd.DataFrame({"x": [0.5] * len(labels), "label": labels}), default=1
        )
        == EMPTY_DECISION_LIST
    )


def test_first_matching_rule_applies_and_greater_than_is_strict(spark):
    rules = DecisionList(
        (Rule((Threshold("x", True, 2),), 7), Rule((Threshold("x", True, 0),), 8)), 9
    )
    statistics = {"x": F.col("id")}
    actual = (
        spark.range(4)
        .select("id", rules.label(statistics), rules.reason(statistics))
        .collect()
    )
    assert sorted(actual) == [
        (0, 9, None),
        (1, 8, "x > 0"),
        (2, 8, "x > 0"),
        (3, 7, "x > 2"),
    ]


def test_edge_case_rows_have_exact_counts_and_keep_passthrough_columns(spark):
    docs = corpora.with_conflicting_columns(
        documents(spark, corpora.make_edge_case_rows())
    ).withColumn("KEPT", F.lit("replaced"))
    rows = collect_rows(apply_quality_rules(docs, EMPTY_DECISION_LIST))
    assert len(rows) == len(corpora.make_edge_case_rows())
    for row in rows:
        assert brute_force.text_counts(row["text"]).items() <= row.items()
        assert row["kept"] is not row["base_failed"]
    corpora.assert_conflicting_columns_preserved(rows)


def test_base_rules_at_boundary_values(spark):
    texts = [
        generate_text(1, 49),
        generate_text(1, 50),
        f"{'a ' * 30}{generate_text(2, 30)}",
        f"{'a ' * 31}{generate_text(2, 30)}",
    ]
    actual = collect_by_key(
        apply_quality_rules(numbered(spark, texts), EMPTY_DECISION_LIST)
    )
    assert [actual[doc_id]["kept"] for doc_id in range(4)] == [False, True, True, False]


def test_drop_low_quality_avoids_shuffle_and_preserves_columns(spark):
    docs = spark.createDataFrame(
        [(1, generate_text(1, 60), "mine"), (2, None, "mine")],
        "doc_id long, text string, kept string",
    )
    filtered_df = drop_low_quality(docs, EMPTY_DECISION_LIST)
    plan = physical_plan(filtered_df, "simple")
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
    assert filtered_df.collect() == [(1, generate_text(1, 60), "mine")]


def test_empty_input_returns_no_rules_and_no_rows(spark):
    docs = documents(spark, [])
    assert (
        learn_quality_rules(docs, spark.createDataFrame([], "doc_id long, quality int"))
        == EMPTY_DECISION_LIST
    )
    assert apply_quality_rules(docs, EMPTY_DECISION_LIST).collect() == []


def test_learned_rules_generalise_to_held_out_documents(
    spark, corpus_dir, corpus_quality
):
    docs, labels = (
        queries.read_table(spark, corpus_dir, table)
        for table in ("documents", "labels")
    )
    actual = collect_by_key(
        apply_quality_rules(
            docs, learn_quality_rules(docs, labels.where("doc_id % 2 = 0"))
        ).drop("text")
    )
    held_out_ids = [
        doc_id
        for doc_id in corpus_quality
        if doc_id % 2 and not actual[doc_id]["base_failed"]
    ]
    assert sum(not corpus_quality[doc_id] for doc_id in held_out_ids) > 10
    assert (
        np.mean(
            [
                actual[doc_id]["kept"] == corpus_quality[doc_id]
                for doc_id in held_out_ids
            ]
        )
        >= 0.98
    )


def test_query_computes_text_counts_for_every_document(spark, corpus_dir, corpus_texts):
    actual = collect_by_key(queries.quality_rules(spark, corpus_dir))
    assert actual.keys() == corpus_texts.keys()
    for doc_id, row in actual.items():
        assert brute_force.text_counts(corpus_texts[doc_id]).items() <= row.items()
        assert row["kept"] == (not row["base_failed"] and row["rule"] is None)
