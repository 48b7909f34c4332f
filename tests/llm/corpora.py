"""Helpers for building small test corpora. All texts and addresses are synthetic."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)

# Column names that the operators use internally, and names that require quoting.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "row_key",
    "key",
    "node",
    "group",
    "count",
    "copies",
    "block",
    "shard",
    "label",
    "matches",
    "vote",
    "rare",
    "frequent",
    "part",
    "number",
    "content",
    "origin",
    "_slice",
    "with.dot",
    "with space",
)


def generate_text(seed: int, n_words: int, alphabet: str = "abcdefghilmnoprstu") -> str:
    """Generate random text with 12 words per line. Texts from different seeds have no passage in common."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)
    )
    return "".join(
        word + (" " if position % 12 else ".\n")
        for position, word in enumerate(words, 1)
    ).rstrip()


def replace_words(text: str, positions: Iterable[int], prefix: str = "x") -> str:
    """Replace the word at each given position with ``prefix`` followed by that position."""
    words = text.split()
    for position in positions:
        words[position] = f"{prefix}{position}"
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two words",
    "no break or\x1cseparator\x00nul",
    "É é ß İ 漢字 🙂🙂 é ́ it's <|endoftext|> 12345",
    "a a a a a a a a a a a a",
    "same line\nsame line\n \n \n\nsame line\r\nSame line\n",
    "#*$%&|<> ~ @!",
    "x" * 70_000,
    generate_text(99, 200_000),
]


def make_edge_case_rows() -> list[tuple]:
    """Build rows for the edge-case texts, plus duplicate rows and rows with duplicate or null IDs."""
    rows = [
        (doc_id, text, (None, "a", "b")[doc_id % 3])
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    duplicate_row = (50, generate_text(50, 80), "a")
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        (50, generate_text(51, 80), "b"),
        (None, generate_text(52, 80), "a"),
        (None, None, None),
    ]


def documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame with three partitions from tuples of ID, text and optional source."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )
    return spark.createDataFrame(table).repartition(3)


def numbered(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Create a documents DataFrame from the texts, with sequential IDs starting at 0."""
    return documents(spark, list(enumerate(texts)))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a column for each name in ``CONFLICTING_COLUMN_NAMES``, with the name as its value."""
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES})


def assert_conflicting_columns_preserved(rows: Sequence[dict]) -> None:
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMN_NAMES
    )


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_by_key(df: DataFrame, key: str = "doc_id") -> dict:
    """Collect rows into a dictionary indexed by the ``key`` column, asserting that it is unique."""
    rows = collect_rows(df)
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
