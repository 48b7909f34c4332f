"""Tests for DartMinHash signatures, spanning edges within groups, and near-duplicate clustering."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from civicmill.llm import near_duplicates, queries, shingles
from civicmill.llm.arrays import hash64
from civicmill.llm.dart_minhash import WeightedSets, compute_signatures
from civicmill.llm.group_links import build_spanning_edges
from civicmill.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from civicmill.llm.shingles import build_shingle_sets, pairwise_weighted_jaccard
from civicmill.llm.texts import TextBuffer
from civicmill.operators.components import connected_components
from tests.llm import brute_force, corpora
from tests.llm.corpora import (
    collect_by_key,
    documents,
    replace_words,
    numbered,
    generate_text,
    collect_rows,
)


def make_weighted_sets(*weights: np.ndarray) -> WeightedSets:
    set_ids, element_ids = np.nonzero(np.stack(weights))
    return WeightedSets(
        len(weights),
        set_ids,
        hash64(element_ids.astype(np.uint64)),
        np.stack(weights)[set_ids, element_ids],
    )


def get_cluster_ids(
    spark, texts: list, config: SimilarityConfig = SimilarityConfig()
) -> dict[int, int]:
    rows_by_id = collect_by_key(cluster_near_duplicates(numbered(spark, texts), config))
    return {doc_id: row["class_id"] for doc_id, row in rows_by_id.items()}


@pytest.mark.parametrize(
    "elements, scale", [(1, 1), (3, 500), (40, 0.3), (40, 4), (30_000, 1.5)]
)
def test_signature_match_rate_approximates_weighted_jaccard(elements, scale):
    left_weights, right_weights = np.random.default_rng(elements).exponential(
        scale, (2, elements)
    )
    left, right = compute_signatures(
        make_weighted_sets(left_weights, right_weights), 4000
    )
    assert (left == right).mean() == pytest.approx(
        np.minimum(left_weights, right_weights).sum()
        / np.maximum(left_weights, right_weights).sum(),
        abs=0.03,
    )


def test_signature_is_fully_populated_and_depends_only_on_set_and_seed():
    sets = np.random.default_rng(0).integers(0, 3, (50, 30))
    batch_signatures = compute_signatures(make_weighted_sets(*sets, np.zeros(30)), 64)
    assert batch_signatures[:-1].all() and not batch_signatures[-1].any()
    assert all(
        (compute_signatures(make_weighted_sets(weights), 64)[0] == row).all()
        for weights, row in zip(sets, batch_signatures)
    )
    assert (
        compute_signatures(make_weighted_sets(*sets), 64, seed=1)
        != batch_signatures[:-1]
    ).all()


def test_similarities_count_repeated_shingles(monkeypatch):
    monkeypatch.setattr(shingles, "MATRIX_CELLS", 7000)
    texts = [
        "a " * 14,
        "A " * 9,
        "a a",
        "a a",
        generate_text(1, 6000),
        replace_words(generate_text(1, 6000), range(0, 6000, 90)),
        "b",
    ]
    sets = list(map(brute_force.shingles, texts))
    actual = pairwise_weighted_jaccard(
        build_shingle_sets(TextBuffer.of(pa.array(texts)), 5)
    )
    assert actual[0, 1] == 0.5
    assert all(
        actual[i, j] == brute_force.weighted_jaccard(sets[i], sets[j])
        for i in range(7)
        for j in range(7)
        if i != j
    )


@pytest.mark.parametrize("chunk_rows", [4, 1000])
def test_spanning_edges_yield_same_components_as_all_pairs_comparison(
    spark, chunk_rows
):
    def match_by_length(payloads):
        lengths = np.diff(payloads.bounds)
        return abs(lengths[:, None] - lengths) <= 1

    nodes = [node for node in range(1, 60) if node % 10]
    members = [(0, node, "x" * node) for node in nodes] + [
        (1, 100, "x"),
        (2, 200, "x"),
        (2, 201, "x"),
    ]
    members = spark.createDataFrame(members, "group long, node long, payload string")
    edges = build_spanning_edges(
        members.withColumn("centrality", F.lit(0)), match_by_length, chunk_rows
    )
    roots = dict(connected_components(edges, "node", "root").table.collect())
    assert roots == {node: node // 10 * 10 + 1 for node in nodes if node % 10 > 1} | {
        201: 200
    }


def test_duplicates_matching_only_the_original_need_one_edge_each(spark):
    def match_original_only(payloads):
        is_original = np.diff(payloads.bounds) > 0
        return is_original[:, None] | is_original

    members = spark.range(3000).selectExpr(
        "0L AS group", "id AS node", "if(id = 77, 1, 0) AS centrality"
    )
    members = members.withColumn("payload", F.repeat(F.lit("x"), F.col("centrality")))
    assert build_spanning_edges(members, match_original_only, 100).count() == 2999


def test_threshold_is_exact_and_clustering_is_transitive(spark):
    words = generate_text(1, 104).split()
    texts = [" ".join(words[:length]) for length in (104, 84, 68)] + [
        generate_text(2, 104),
        " ".join(generate_text(2, 104).split()[:83]),
    ]
    assert brute_force.weighted_jaccard(*map(brute_force.shingles, texts[:2])) == 0.8
    assert get_cluster_ids(spark, texts) == {0: 0, 1: 0, 2: 0, 3: 3, 4: 4}


def test_clusters_match_brute_force_on_skewed_groups_and_templated_texts(
    spark, either_join, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "CROWDED_CHUNKS", 8)
    rng = random.Random(0)
    exact_copies = [generate_text(1, 80)] * 150
    edited_copies = [
        replace_words(
            generate_text(2, 200), rng.sample(range(200), rng.randint(1, 6)), f"n{n}"
        )
        for n in range(120)
    ]
    templated = [
        f"{generate_text(3, 150)} {generate_text(100 + n // 2 if n < 10 else 100 + n, 60)} w{n}"
        for n in range(150)
    ]
    texts = [
        *exact_copies,
        *edited_copies,
        *templated,
        *(generate_text(1000 + n, 50) for n in range(30)),
    ]
    expected = brute_force.find_duplicate_clusters(dict(enumerate(texts)))
    assert 180 < len(set(expected.values())) < 290
    assert get_cluster_ids(spark, texts, SimilarityConfig(chunk_rows=6)) == expected


def test_edge_case_rows_are_clustered_and_deduplicated(spark):
    docs = corpora.with_conflicting_columns(
        documents(spark, corpora.make_edge_case_rows())
    )
    clustered = collect_rows(cluster_near_duplicates(docs))
    deduplicated = collect_rows(drop_near_duplicates(docs))
    assert len(clustered) == len(corpora.make_edge_case_rows())
    duplicates = sorted(
        (row["class_id"], row["class_size"], row["kept"])
        for row in clustered
        if row["class_size"] > 1
    )
    assert duplicates == [(0, 4, False)] * 3 + [
        (0, 4, True),
        (50, 2, False),
        (50, 2, True),
    ]
    assert sorted(str(row["doc_id"]) for row in deduplicated) == sorted(
        map(str, [0, *range(3, 12), 50, 50, None])
    )
    assert list(deduplicated[0]) == docs.columns
    corpora.assert_conflicting_columns_preserved(deduplicated)


def test_very_long_texts_are_compared_without_truncation(spark):
    long_text = corpora.EDGE_CASE_TEXTS[-1]
    texts = [
        long_text,
        replace_words(long_text, range(0, 200_000, 100)),
        replace_words(long_text, range(160_000, 200_000)),
    ]
    assert get_cluster_ids(spark, texts) == {0: 0, 1: 0, 2: 2}


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []


def test_query_clusters_match_brute_force(spark, corpus_dir, corpus_texts):
    actual = collect_by_key(queries.near_duplicates(spark, corpus_dir))
    assert {
        doc_id: row["class_id"] for doc_id, row in actual.items()
    } == brute_force.find_duplicate_clusters(corpus_texts)
    assert all(
        row["kept"] == (row["class_id"] == doc_id) for doc_id, row in actual.items()
    )
