"""Tests for writing token IDs to binary files and reading them back."""

import json
import os
import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from civicmill.llm import queries
from civicmill.llm.token_files import read_token_files, write_token_files
from tests.llm import corpora
from tests.llm.corpora import documents, numbered, generate_text, collect_rows


def tokenizer_path(name: str = queries.TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_texts(texts: list, tokenizer_file: str, end_id: int = 1) -> list[list[int]]:
    encodings = Tokenizer.from_file(tokenizer_file).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, end_id] for encoding in encodings]


def collect_in_stream_order(df) -> list[dict]:
    rows = sorted(collect_rows(df), key=lambda row: row["start"])
    assert [row["start"] for row in rows] == np.cumsum(
        [0, *(row["n_tokens"] for row in rows)]
    )[:-1].tolist()
    return rows


@pytest.mark.parametrize(
    "name, word_by_word, end_id",
    [(queries.TOKENIZER_FILE, True, 1), ("byte_bpe_50k.json", False, 70_000)],
)
def test_edge_case_rows_round_trip_in_order(
    spark, tmp_path, name, word_by_word, end_id
):
    rows = corpora.make_edge_case_rows()
    output_dir = str(tmp_path / "new folder")
    docs = corpora.with_conflicting_columns(documents(spark, rows))
    write_token_files(docs, output_dir, tokenizer_path(name), end_id, word_by_word)
    actual = collect_in_stream_order(read_token_files(spark, output_dir))
    assert [row["doc_id"] for row in actual] == [*range(12), 50, 50, 50, None, None]
    expected = zip(
        (row[0] for row in rows),
        encode_texts([row[1] for row in rows], tokenizer_path(name), end_id),
    )
    assert sorted(json.dumps([row["doc_id"], row["ids"]]) for row in actual) == sorted(
        map(json.dumps, expected)
    )


def test_word_by_word_encoding_matches_tokenizer_on_adversarial_text(spark, tmp_path):
    """Fuzz with combining marks, contractions, special tokens and the separator between uncached words."""
    fragments = [
        *"AJIaTs1 \n.,!=~'<|\u030c\u0307\u0338\u00a0\u0085\x1cΣİé",
        "'ll",
        "<|endoftext|>",
        "<|Endoftext|>",
        "Word",
    ]
    rng = random.Random(0)
    output_dir = str(tmp_path / "tokens")
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(6000)]
    texts[3000:] = [text.replace("~", "") for text in texts[3000:]]
    write_token_files(
        numbered(spark, texts), output_dir, tokenizer_path(), 1, word_by_word=True
    )
    assert [
        row["ids"]
        for row in collect_in_stream_order(read_token_files(spark, output_dir))
    ] == encode_texts(texts, tokenizer_path())


def test_files_can_be_memory_mapped_without_spark(spark, tmp_path):
    texts = [generate_text(seed, 40) for seed in range(200)]
    output_dir = tmp_path / "tokens"
    write_token_files(
        numbered(spark, texts), str(output_dir), tokenizer_path(), 1, shard_bytes=3000
    )
    shards = pq.read_table(output_dir / "manifest").sort_by("shard").to_pylist()
    actual = []
    for shard in shards:
        assert shard["base"] == sum(map(len, actual)) and shard["first_doc_id"] == len(
            actual
        )
        tokens = np.memmap(output_dir / f"{shard['name']}.tokens", "<u2", "r")
        offsets = np.memmap(output_dir / f"{shard['name']}.offsets", "<u8", "r")
        actual.extend(
            tokens[start:end].tolist() for start, end in zip(offsets, offsets[1:])
        )
    assert len(shards) > 10 and actual == encode_texts(texts, tokenizer_path())


def test_read_ignores_orphaned_files_and_rejects_truncated_files(spark, tmp_path):
    output_dir = tmp_path / "tokens"
    write_token_files(
        numbered(spark, ["some words"]), str(output_dir), tokenizer_path(), 1
    )
    (token_file,) = output_dir.glob("*.tokens")
    Path(output_dir, "shard-000000-lost.tokens").write_bytes(b"half written")
    assert read_token_files(spark, str(output_dir)).count() == 1
    token_file.write_bytes(token_file.read_bytes()[:-2])
    with pytest.raises(Exception, match="size that the manifest gives"):
        read_token_files(spark, str(output_dir)).collect()


def test_empty_input_round_trips_and_existing_output_dir_is_rejected(spark, tmp_path):
    output_dir = str(tmp_path / "tokens")
    write_token_files(documents(spark, []), output_dir, tokenizer_path(), 1)
    assert read_token_files(spark, output_dir).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, []), output_dir, tokenizer_path(), 1)


def test_query_checksums_match_full_text_encoding(spark, corpus_dir, corpus_texts):
    actual = collect_in_stream_order(queries.token_files(spark, corpus_dir))
    doc_ids = sorted(corpus_texts)
    expected = encode_texts(
        [corpus_texts[doc_id] for doc_id in doc_ids], tokenizer_path()
    )
    assert [row["doc_id"] for row in actual] == doc_ids
    digests = [
        (len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())) for ids in expected
    ]
    assert [(row["n_tokens"], row["ids_crc32"]) for row in actual] == digests
