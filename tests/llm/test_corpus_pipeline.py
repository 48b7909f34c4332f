"""End-to-end tests for the corpus pipeline, using a synthetic corpus with known defects."""

from collections import Counter

import pytest

import corpus_pipeline
from civicmill.llm.token_files import read_token_files
from civicmill.sources.scratch import store
from tests.llm import corpora
from tests.llm.corpora import documents, replace_words, generate_text, collect_rows

BENCHMARK_QUESTION = generate_text(7000, 14)
CLEAN_DOCS = [
    (doc_id, generate_text(doc_id, 256), "abc"[doc_id % 3])
    for doc_id in range(100, 160)
]

# Synthetic text that is deliberately corrupted.
LOW_QUALITY_DOCS = [
    (doc_id, generate_text(doc_id, 100).replace(" ", "### "), "a")
    for doc_id in range(200, 212)
]
DUPLICATE_DOCS = [
    (300, CLEAN_DOCS[0][1], "b"),
    (301, replace_words(CLEAN_DOCS[1][1], [5, 90]), "c"),
]
CONTAMINATED_DOCS = [
    (
        400,
        f"{generate_text(400, 60)} {BENCHMARK_QUESTION.title()} {generate_text(401, 60)}",
        "a",
    )
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    labels = [(doc_id, 1) for doc_id, *_ in CLEAN_DOCS[:30]] + [
        (doc_id, 0) for doc_id, *_ in LOW_QUALITY_DOCS[:6]
    ]
    documents(
        spark, CLEAN_DOCS + LOW_QUALITY_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS
    ).write.parquet(str(path / "documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        str(path / "labels.parquet")
    )
    spark.createDataFrame(
        [(1, BENCHMARK_QUESTION)], "item_id long, text string"
    ).write.parquet(str(path / "benchmark.parquet"))
    return str(path)


def run_stages_separately(spark, docs, data_dir: str) -> list[list[dict]]:
    results, input_dtypes = [], docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = store(stage(spark, docs, data_dir), name)
        results.append(collect_rows(docs))
    return results


def ids(rows) -> Counter:
    return Counter(row["doc_id"] if isinstance(row, dict) else row[0] for row in rows)


def test_each_stage_drops_expected_rows_and_pipeline_writes_token_files(
    spark, folder, tmp_path
):
    filtered, deduplicated, decontaminated, mixed, encoded = run_stages_separately(
        spark, spark.read.parquet(f"{folder}/documents.parquet"), folder
    )
    assert [ids(filtered), ids(deduplicated), ids(decontaminated)] == [
        ids(CLEAN_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS),
        ids(CLEAN_DOCS + CONTAMINATED_DOCS),
        ids(CLEAN_DOCS),
    ]
    assert Counter(row["source"] for row in mixed) == {"a": 40, "b": 33, "c": 17}
    assert {tuple(row.values()) for row in mixed} <= set(CLEAN_DOCS) and ids(
        encoded
    ) == ids(mixed)

    corpus_pipeline.main([folder, str(tmp_path / "tokens")])
    index_rows = collect_rows(spark.read.parquet(str(tmp_path / "tokens/index")))
    assert sorted(tuple(row.values()) for row in index_rows) == sorted(
        tuple(row.values()) for row in encoded
    )
    assert read_token_files(spark, str(tmp_path / "tokens")).count() == 90


def test_handles_edge_case_rows_and_preserves_conflicting_columns(spark, folder):
    docs = corpora.with_conflicting_columns(
        documents(spark, corpora.make_edge_case_rows())
    )
    filtered, deduplicated, decontaminated, mixed, encoded = run_stages_separately(
        spark, docs, folder
    )
    assert ids(filtered) == {11: 1, 50: 3, None: 1} and ids(deduplicated) == ids(
        decontaminated
    ) == {11: 1, 50: 2, None: 1}
    assert ids(encoded) == ids(mixed)
    corpora.assert_conflicting_columns_preserved(mixed)


@pytest.mark.parametrize(
    "name, rows",
    [
        ("near_duplicates", 2),
        ("decontamination", 4),
        ("source_mix", 2),
        ("token_files", 4),
    ],
)
def test_downstream_stages_handle_null_and_empty_texts(spark, folder, name, rows):
    docs = documents(
        spark,
        [
            (None, None, None),
            (None, None, None),
            (1, "", "a"),
            (2, generate_text(2, 512), None),
        ],
    )
    assert dict(corpus_pipeline.STAGES)[name](spark, docs, folder).count() == rows


def test_every_stage_handles_empty_input(spark, folder):
    assert run_stages_separately(spark, documents(spark, []), folder) == [[]] * 5
