"""Fixtures for the sample corpus."""

from pathlib import Path

import pytest

from tests.llm.corpora import read_rows


@pytest.fixture(scope="session")
def corpus_dir(data_root: Path) -> str:
    """Return the path to a corpus of 1,000 documents with their labels, pages and benchmark."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def corpus_texts(corpus_dir: str) -> dict[int, str]:
    return {row["doc_id"]: row["text"] for row in read_rows(corpus_dir, "documents")}


@pytest.fixture(scope="session")
def corpus_quality(corpus_dir: str) -> dict[int, int]:
    return {row["doc_id"]: row["quality"] for row in read_rows(corpus_dir, "labels")}
