"""Vectorized text processing on executors: split UTF-8 columns into words without a Python object per word."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicmill.llm.arrays import (
    lengths_to_offsets,
    count_true,
    expand_indices,
    hash64,
    batch_slices,
    segment_sums,
    find_true_runs,
)

# Spark holds several off-heap copies of each Arrow batch. The default batch size suits narrow rows, not documents.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20

# Bytes of text processed per chunk. A longer text gets its own chunk.
CHUNK_BYTES = 1 << 20

# Minimum size counted for a text when chunking. This covers fixed per-text overhead and caps the texts per chunk.
MIN_TEXT_BYTES = 2048

# BYTE_MASKS[n] keeps the first n bytes of a little-endian integer.
BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)


def build_byte_class_table(pattern: str) -> bytes:
    """Build a translation table that maps bytes in a regex character class to 1 and all others to 0."""
    return bytes(
        bool(re.fullmatch(pattern.encode(), bytes([value]))) for value in range(256)
    )


WORD_CHARACTER = r"[^\x20\x09-\x0D]"
WORD_BYTES = build_byte_class_table(WORD_CHARACTER)
CONTINUATION_BYTES = build_byte_class_table(r"[\x80-\xBF]")


@dataclass(frozen=True)
class TextBuffer:
    """Texts concatenated in ``data``, delimited by the byte offsets in ``bounds``."""

    data: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> TextBuffer:
        """Build a buffer from a string or binary column, treating nulls as empty texts."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(data[bounds[0] : bounds[-1]].to_pybytes(), bounds - bounds[0])

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def part(self, start: int, stop: int) -> TextBuffer:
        """Return the texts from ``start`` (inclusive) to ``stop`` (exclusive)."""
        bounds = self.bounds[start : stop + 1]
        return TextBuffer(self.data[bounds[0] : bounds[-1]], bounds - bounds[0])

    def lowered(self) -> TextBuffer:
        """Return a copy with ASCII letters lowercased. Byte offsets are unchanged."""
        return TextBuffer(self.data.lower(), self.bounds)

    def padded(self) -> TextBuffer:
        """Return a copy with a space before and after each text."""
        data = np.insert(
            np.frombuffer(self.data, np.uint8),
            np.repeat(self.bounds, 2)[1:-1],
            ord(" "),
        )
        return TextBuffer(data.tobytes(), self.bounds + 2 * np.arange(len(self.bounds)))

    def flags(self, byte_class: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes in ``byte_class``, a table from ``build_byte_class_table``."""
        return np.frombuffer(self.data.translate(byte_class), bool)

    def count(self, byte_class: bytes) -> np.ndarray:
        """Count the bytes of each text that belong to ``byte_class``."""
        return count_true(self.flags(byte_class), self.bounds)

    def words(self, byte_class: bytes = WORD_BYTES) -> WordSpans:
        """Split each text into maximal runs of bytes that belong to ``byte_class``."""
        starts, ends = find_true_runs(self.flags(byte_class), self.bounds)
        return WordSpans(self.data, starts, ends, np.searchsorted(starts, self.bounds))


@dataclass(frozen=True)
class WordSpans:
    """Byte ranges of the words in ``data``. ``bounds`` holds the word indices that delimit each text."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    def strings(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        offsets = np.append(np.stack([self.starts, self.ends], axis=1), len(self.data))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        words_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), 2 * len(self), buffers
        )
        return words_and_gaps.take(np.arange(0, 2 * len(self), 2))

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words and return the indices and the dictionary."""
        encoded = self.strings().dictionary_encode()
        return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_ranges(self.data, self.starts, self.ends)


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padding past the end of the data."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))


def hash_ranges(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte range. Ranges must be non-empty."""
    blocks = sliding_uint64_view(data)
    lengths = ends - starts
    hashes = hash64(blocks[starts] & BYTE_MASKS[np.minimum(lengths, 8)], lengths)
    long_ranges = np.flatnonzero(lengths > 8)
    n_tail_blocks = (lengths[long_ranges] - 1) // 8
    range_idx, block_idx = expand_indices(n_tail_blocks)
    offsets = starts[long_ranges][range_idx] + 8 * (block_idx + 1)
    tail = (
        blocks[offsets]
        & BYTE_MASKS[np.minimum(ends[long_ranges][range_idx] - offsets, 8)]
    )
    hashes[long_ranges] = hash64(
        hashes[long_ranges],
        segment_sums(hash64(tail, block_idx + 1), lengths_to_offsets(n_tail_blocks)),
    )
    return hashes


def iter_text_chunks(
    column: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[slice, TextBuffer]]:
    """Yield a row slice and a ``TextBuffer`` for each chunk of the column. Texts are never split across chunks."""
    sizes = pc.binary_length(column).fill_null(0).to_numpy()
    for row_slice in batch_slices(np.maximum(sizes, MIN_TEXT_BYTES), CHUNK_BYTES):
        yield row_slice, TextBuffer.of(column[row_slice])


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` per chunk, passing the first column as a ``TextBuffer``.

    Only the UDF's arguments are serialized to Python; the other columns stay in the JVM.
    """

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        text_col, *other_cols = columns
        results = [
            func(texts, *(col[rows] for col in other_cols))
            for rows, texts in iter_text_chunks(text_col)
        ]
        return pa.concat_arrays(results)

    _limit_arrow_batch_size(SparkSession.active())
    return F.arrow_udf(apply_in_chunks, return_type)


def map_texts(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``mapInArrow`` with a batch size suited to text columns."""
    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(func, schema)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless it is already configured. It can only be set session-wide."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)
