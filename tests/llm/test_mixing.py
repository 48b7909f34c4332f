"""Tests for capped target allocation, Sainte-Laguë apportionment and source mixing."""

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from civicmill.llm import apportionment, queries
from civicmill.llm.apportionment import allocate_capped_shares, allocate_sainte_lague
from civicmill.llm.mixing import (
    MixConfig,
    assign_round_robin_weights,
    plan_source_mix,
    resample_documents,
)
from civicmill.session import temporary_settings
from tests.comparing import assert_same_rows, physical_plan
from tests.llm import brute_force, corpora
from tests.llm.corpora import collect_by_key, documents, collect_rows

SMALL_BLOCK_RECIPE = MixConfig(block_words=10, shard_blocks=16)


def redistribute_targets(sizes: dict, weights: dict, budget: float = 1.5) -> dict:
    """Cap each target at twice the source size and redistribute the excess until none exceeds its cap."""
    targets = {}
    while uncapped := [source for source in sizes if source not in targets]:
        per_weight = (budget * sum(sizes.values()) - sum(targets.values())) / sum(
            weights[source] for source in uncapped
        )
        capped = {
            source: 2 * sizes[source]
            for source in uncapped
            if per_weight * weights[source] > 2 * sizes[source]
        }
        targets |= capped or {
            source: per_weight * weights[source] for source in uncapped
        }
    return targets


def make_weights(spark, weights):
    return spark.createDataFrame(weights, "source string, weight double")


@pytest.fixture(scope="module")
def corpus(spark):
    sources = ["hot"] * 4 + ["a", "b", None, None]
    rows = [
        (doc_id, "w " * (doc_id * 7 % 40), sources[doc_id % 8]) for doc_id in range(160)
    ]
    return documents(spark, rows), make_weights(
        spark, [("hot", 2.0), ("a", 5.0), ("b", 0.5), (None, 1.0)]
    )


@pytest.mark.parametrize(
    "total, expected",
    [
        (80, [50, 20, 10, 0]),
        (160, [60, 50, 50, 0]),
        (5000, [60, 50, 1000, 0]),
        (0, [0, 0, 0, 0]),
    ],
)
def test_excess_from_capped_sources_is_redistributed(spark, total, expected):
    sources = spark.createDataFrame(
        [("a", 5, 60), ("b", 2, 50), ("c", 1, 1000), ("d", 0, 70)],
        "source string, weight long, cap long",
    )
    assert [
        row.target
        for row in allocate_capped_shares(sources, total).orderBy("source").collect()
    ] == pytest.approx(expected)


def test_sainte_lague_assigns_each_seat_to_highest_quotient(spark, monkeypatch):
    monkeypatch.setattr(apportionment, "ROWS_PER_TASK", 7)
    claims = {"a": 53.4, "b": 24.0, "c": 24.0, "d": 8.0, "e": 0.6, "f": 0.0}
    seat_counts = Counter()
    expected = []
    for seat in range(110):
        source = min(
            (name for name in claims if claims[name]),
            key=lambda name: (2 * seat_counts[name] + 1) / claims[name],
        )
        expected.append((seat, source, seat_counts[source]))
        seat_counts[source] += 1
    assert (
        sorted(
            allocate_sainte_lague(
                spark.createDataFrame(claims.items(), "source string, claim double"),
                110,
            ).collect()
        )
        == expected
    )


def test_weights_cycle_in_code_point_order_with_null_last(spark):
    docs = documents(
        spark, [(1, "", source) for source in ["b", None, "a10", "a2", "B", "b"]]
    )
    assert dict(assign_round_robin_weights(docs, [5.0, 2.0, 1.0]).collect()) == {
        "B": 5,
        "a10": 2,
        "a2": 1,
        "b": 5,
        None: 2,
    }


def test_blocks_are_full_quotas_match_targets_and_word_counts_reconcile(
    spark, corpus, either_join
):
    mix = plan_source_mix(*corpus, SMALL_BLOCK_RECIPE)
    docs = collect_by_key(mix.documents)
    quotas = collect_rows(mix.quotas)
    pieces = collect_rows(mix.pieces)
    targets = {row["source"]: row["target"] for row in docs.values()}
    sizes = {row["source"]: row["source_size"] for row in docs.values()}
    assert targets == pytest.approx(
        redistribute_targets(sizes, dict(corpus[1].collect()))
    )

    blocks = defaultdict(list)
    sampled_words = Counter()
    for piece in sorted(pieces, key=lambda piece: piece["place"]):
        assert piece["place"] == sum(
            previous["n_words"] for previous in blocks[piece["seat"]]
        )
        assert piece["first_word"] + piece["n_words"] <= docs[piece["doc_id"]]["size"]
        blocks[piece["seat"]].append(piece)
        sampled_words[piece["doc_id"]] += piece["n_words"]
    assert sorted(blocks) == list(range(round(sum(targets.values()) / 10)))
    assert all(
        sum(piece["n_words"] for piece in block) == 10 for block in blocks.values()
    )
    assert all(
        row["taken"] == sampled_words[doc_id] <= 2 * row["size"]
        for doc_id, row in docs.items()
    )
    block_counts = Counter(
        (block[0]["shard"], block[0]["source"]) for block in blocks.values()
    )
    assert block_counts == {
        (row["shard"], row["source"]): row["blocks"] for row in quotas
    }
    for shard in range(len(blocks) // 16):
        assert all(
            abs(
                block_counts[shard, source]
                - 16 * targets[source] / sum(targets.values())
            )
            < 1.5
            for source in targets
        )


def test_source_is_fully_sampled_before_any_word_repeats(spark, corpus):
    epochs_by_source = defaultdict(list)
    for row in collect_rows(
        plan_source_mix(*corpus, SMALL_BLOCK_RECIPE).documents.filter("size > 0")
    ):
        epochs_by_source[row["source"]].append(row["taken"] / row["size"])
    assert all(
        max(epochs) - min(epochs) <= 1 and sum(n % 1 > 0 for n in epochs) <= 1
        for epochs in epochs_by_source.values()
    )


def test_mix_depends_on_seed_but_not_on_partitioning(spark, corpus):
    docs, weights = corpus
    pieces = plan_source_mix(docs, weights, SMALL_BLOCK_RECIPE).pieces
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert_same_rows(
            plan_source_mix(docs.repartition(5), weights, SMALL_BLOCK_RECIPE).pieces,
            pieces,
        )
    assert (
        plan_source_mix(
            docs, weights, MixConfig(block_words=10, shard_blocks=16, seed=1)
        )
        .pieces.exceptAll(pieces)
        .count()
    )


def test_sources_without_positive_weight_are_not_sampled(spark, corpus):
    weights = make_weights(
        spark, [("a", 1.0), ("a", 0.0), ("b", -1.0), (None, None), ("absent", 9.0)]
    )
    sampling_rates = (
        plan_source_mix(corpus[0], weights, SMALL_BLOCK_RECIPE)
        .documents.groupBy("source")
        .agg(F.sum("taken") / F.sum("size"))
    )
    assert dict(sampling_rates.collect()) == {"a": 2, "b": 0, "hot": 0, None: 0}


def test_resampling_repeats_edge_case_rows_intact_and_drops_blank_texts(spark):
    rows = [row for row in corpora.make_edge_case_rows() if len(row[1] or "") < 100_000]
    docs = corpora.with_conflicting_columns(documents(spark, rows))
    resampled = collect_rows(
        resample_documents(
            docs,
            assign_round_robin_weights(docs, [1.0]),
            MixConfig(budget=2, block_words=1),
        )
    )
    actual = Counter((row["doc_id"], row["text"], row["source"]) for row in resampled)
    assert actual == Counter(row for row in 2 * rows if brute_force.words(row[1]))
    assert list(resampled[0]) == docs.columns
    corpora.assert_conflicting_columns_preserved(resampled)


def test_very_long_document_is_partially_sampled(spark):
    docs = documents(spark, [(1, corpora.EDGE_CASE_TEXTS[-1], "only")])
    (row,) = plan_source_mix(
        docs, assign_round_robin_weights(docs, [1.0]), MixConfig(block_words=1000)
    ).documents.collect()
    assert (row.size, row.target, row.taken) == (200_000, 300_000, 300_000)


def test_empty_input_returns_empty_mix(spark):
    docs = documents(spark, [])
    assert [
        table.count()
        for table in plan_source_mix(docs, assign_round_robin_weights(docs, [1.0]))
    ] == [0, 0, 0]


def test_query_meets_targets_within_tolerance_without_python_udfs(spark, corpus_dir):
    result = queries.source_mix(spark, corpus_dir)
    docs = corpora.read_rows(corpus_dir, "documents")
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", physical_plan(result))
    actual = collect_by_key(result)
    sizes = Counter()
    sampled_words = Counter()
    for doc in docs:
        sizes[doc["source"]] += len(brute_force.words(doc["text"]))
        sampled_words[doc["source"]] += actual[doc["doc_id"]]["taken"]
    targets = redistribute_targets(
        sizes,
        {source: (5, 2, 1)[index % 3] for index, source in enumerate(sorted(sizes))},
    )
    assert len(actual) == len(docs) and all(
        abs(sampled_words[source] - targets[source]) <= 256 for source in sizes
    )
    for doc in docs:
        row = actual[doc["doc_id"]]
        assert (row["size"], row["source_size"]) == (
            len(brute_force.words(doc["text"])),
            sizes[doc["source"]],
        )
        assert (
            row["target"] == pytest.approx(targets[doc["source"]])
            and 0 <= row["taken"] <= 2 * row["size"]
        )
