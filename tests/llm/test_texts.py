"""Tests for the text and corpus helpers shared by all operators."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from civicmill.llm.corpus import (
    sample_labelled_docs,
    map_grouped_batches,
    with_row_keys,
)
from civicmill.llm.texts import BATCH_SETTING, TextBuffer, map_texts, iter_text_chunks
from civicmill.session import clone_session, temporary_settings
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    numbered,
    collect_rows,
    with_conflicting_columns,
)


@settings(deadline=None, database=None)
@given(
    st.lists(st.none() | st.text(" \n\x00aé漢", max_size=40), min_size=1, max_size=8)
)
def test_word_splitting_matches_regex_and_hashes_are_consistent(texts):
    words = TextBuffer.of(pa.array(["skipped", *texts], pa.string())[1:]).words()
    expected = [[word.encode() for word in brute_force.words(text)] for text in texts]
    actual = words.strings().to_pylist()
    assert actual == sum(expected, [])
    assert np.diff(words.bounds).tolist() == list(map(len, expected))
    hashes = words.hashes().tolist()
    assert len(set(actual)) == len(set(hashes)) == len(set(zip(actual, hashes)))


def test_chunks_contain_each_text_once_without_splitting():
    column = pa.array(["a" * 700_000, None, "b" * 3_000_000, "", "c"])
    chunks = list(iter_text_chunks(column))
    assert len(chunks) > 1 and sum(len(texts) for _, texts in chunks) == 5
    assert (
        b"".join(texts.data for _, texts in chunks)
        == b"a" * 700_000 + b"b" * 3_000_000 + b"c"
    )


def test_chunk_row_count_is_capped_for_short_texts():
    assert (
        max(len(texts) for _, texts in iter_text_chunks(pa.array(["a"] * 10_000)))
        == 512
    )


def test_arrow_batch_size_is_capped_unless_set_in_session_config(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"bytes": [batch.nbytes]}) for batch in batches)

    def get_max_batch_bytes(session) -> int:
        texts = session.range(0, 2000, numPartitions=1).selectExpr(
            "repeat('x', 5000) AS text"
        )
        return max(map_texts(texts, get_batch_sizes, "bytes long").collect()).bytes

    assert (
        get_max_batch_bytes(spark.newSession())
        < 5e6
        < get_max_batch_bytes(clone_session(spark, {BATCH_SETTING: "64m"}))
    )


def test_unique_non_null_ids_are_used_as_row_keys(spark):
    keyed_df, key_col = with_row_keys(documents(spark, [(-5, "a"), (2**62, "b")]))
    assert all(row[key_col] == row["doc_id"] for row in collect_rows(keyed_df))


def test_duplicate_and_null_ids_get_ordered_surrogate_keys(spark):
    docs = with_conflicting_columns(
        documents(spark, [(None, "n"), (7, "a"), (7, "a"), (3, None), (7, "b")])
    )
    keyed_df, key_col = with_row_keys(docs)
    rows = sorted(collect_rows(keyed_df), key=lambda row: row[key_col])
    assert [(row[key_col], row["doc_id"]) for row in rows] == [
        (0, 3),
        (1, 7),
        (2, 7),
        (3, 7),
        (4, None),
    ]
    assert rows == sorted(
        collect_rows(with_row_keys(docs.repartition(2))[0]),
        key=lambda row: row[key_col],
    )
    assert_conflicting_columns_preserved(rows)


def test_labelled_sample_is_bounded_and_deduplicated(spark):
    docs = numbered(spark, list("abcdef")).union(
        documents(spark, [(1, "z"), (None, "n")])
    )
    labels = [(0, 1), (1, 1), (1, 0), (2, None), (3, 1), (None, 1), (99, 1)]
    labels = spark.createDataFrame(labels, "doc_id long, quality int")
    assert sorted(sample_labelled_docs(docs, labels, "quality", 10, 0).collect()) == [
        (0, 1, "a"),
        (1, 0, "b"),
        (3, 1, "d"),
    ]
    assert sample_labelled_docs(docs, labels, "quality", 2, 0).count() == 2


def test_groups_are_never_split_between_batches(spark):
    def count_by_key(batch):
        yield pa.RecordBatch.from_struct_array(batch["key"].value_counts())

    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}
    ):
        keys = spark.range(100).selectExpr("CAST(sqrt(id) AS LONG) AS key")
        actual = map_grouped_batches(
            keys, "key", count_by_key, "values long, counts long"
        ).collect()
    assert sorted(actual) == [(key, 2 * key + 1) for key in range(10)]
