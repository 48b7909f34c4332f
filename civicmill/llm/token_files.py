"""Read and write token IDs as flat binary files that a trainer can memory-map.

A directory holds shards in ascending ``doc_id`` order. Each shard has three files:

- ``.tokens``: the concatenated token IDs of its documents, as little-endian uint16,
  or uint32 if the vocabulary requires it
- ``.offsets``: each document's start offset and the final end offset, as uint64
- ``.documents``: the ``doc_id`` values, as Parquet

The ``manifest`` Parquet table lists each shard with its ``base``, the token count of all preceding
shards. Each task attempt writes to a unique file name, and only attempts that Spark commits appear
in the manifest. Losing an executor therefore leaves at worst some orphaned files.
"""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import chain, pairwise
from math import ceil
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from civicmill.llm.arrays import blobs, lists, batch_slices, find_true_runs
from civicmill.llm.corpus import total_text_bytes
from civicmill.llm.texts import (
    WORD_BYTES,
    TextBuffer,
    WordSpans,
    build_byte_class_table,
    map_texts,
    iter_text_chunks,
)
from civicmill.sources.files import Location

# Number of words whose token IDs are cached per task, at about 150 bytes each.
WORD_CACHE_SIZE = 1 << 20

# Uncached words are tokenized in batches of this size, joined by a rare separator. Batching halves the cost.
WORDS_PER_CALL = 512
WORD_SEPARATOR = b" ~ "

LETTERS = build_byte_class_table(r"[A-Za-z]")
PUNCTUATION = build_byte_class_table(r'[!"#$%&)*,.:;?]')

# A character with a UTF-8 lead byte below this value is never a combining character.
FIRST_COMBINING_BYTE = 0xCC

# Target number of tokens per batch yielded by the reader.
CHUNK_TOKENS = 1 << 20


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    end_id: int,
    word_by_word: bool = False,
    shard_bytes: int = 64 << 20,
) -> None:
    """Tokenize each full text, append ``end_id`` and write shards covering about ``shard_bytes`` of text each.

    ``output_dir`` must not exist and must be accessible to all executors. Set ``word_by_word`` only if the
    tokenizer is case-insensitive, drops whitespace, and never merges a word with the next word or with
    trailing punctuation. Each task then caches encodings per word, giving the same IDs four times faster.

    Null or empty text encodes to just ``end_id``. Every row is written: rows with the same ``doc_id``
    are adjacent, in an order that depends only on their text, and null IDs sort last. Empty
    input produces an empty manifest. Other columns are ignored.
    """
    spark = docs.sparkSession
    target = Location(docs.sparkSession, output_dir)
    if target.exists():
        raise FileExistsError(
            f"{output_dir} exists; token files are written to a new folder."
        )
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    dtype = np.dtype(
        "<u2" if max(end_id, *tokenizer.get_vocab().values()) < 1 << 16 else "<u4"
    )
    tokenizer_bc = spark.sparkContext.broadcast(tokenizer)
    uri = target.uri()

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first := next(batches, None)) is not None:
            yield _write_shard(
                chain([first], batches),
                uri,
                _Encoder(tokenizer_bc.value, dtype, end_id, word_by_word),
            )

    n_shards = max(
        ceil(total_text_bytes(docs) / shard_bytes),
        spark.sparkContext.defaultParallelism,
    )
    tiebreakers = F.xxhash64("text").alias("content"), F.spark_partition_id().alias(
        "origin"
    )
    order_by = F.asc_nulls_last("doc_id"), "content", "origin"
    sorted_df = (
        docs.select("doc_id", "text", *tiebreakers)
        .repartitionByRange(n_shards, *order_by)
        .sortWithinPartitions(*order_by)
    )
    doc_id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"shard long, name string, dtype string, n_documents long, n_tokens long, first_doc_id {doc_id_type}"
    manifest = map_texts(sorted_df.select("doc_id", "text"), write_shard, schema)
    base_offset = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    manifest.withColumn("base", base_offset).write.parquet(f"{output_dir}/manifest")


def read_token_files(
    spark: SparkSession, input_dir: str, packed: bool = False
) -> DataFrame:
    """Read each document's ``doc_id``, global token offset (``start``), ``n_tokens`` and ``ids``.

    ``ids`` is an array, or a binary value of little-endian uint32s if ``packed`` is set.
    Files on a mounted filesystem are memory-mapped; other filesystems use range reads.
    """
    manifest = spark.read.parquet(f"{input_dir}/manifest")
    uri = Location(spark, input_dir).uri()

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                yield from _read_shard(uri, shard, blobs if packed else lists)

    doc_id_type = manifest.schema["first_doc_id"].dataType.simpleString()
    ids_type = "binary" if packed else "array<int>"
    partitioned_df = manifest.repartitionByRange(max(manifest.count(), 1), "shard")
    return partitioned_df.mapInArrow(
        read_shards, f"doc_id {doc_id_type}, start long, n_tokens long, ids {ids_type}"
    )


@dataclass
class _Encoder:
    """Encode texts into a flat array of token IDs and the offsets that delimit each text."""

    tokenizer: Tokenizer
    dtype: np.dtype
    end_id: int
    word_by_word: bool
    known_words: dict[bytes, bytes] = field(default_factory=dict)

    def __call__(self, texts: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
        if self.word_by_word:
            words = _pretokenize(texts)
            word_ids, vocabulary = words.numbered()
            encoded = TextBuffer.of(
                self._look_up(vocabulary.to_numpy(zero_copy_only=False)).take(word_ids)
            )
            bounds = encoded.bounds[words.bounds] // self.dtype.itemsize
        else:
            encoded_texts = [
                self._encode(texts.data[start:end]).tobytes()
                for start, end in pairwise(texts.bounds)
            ]
            encoded = TextBuffer.of(pa.array(encoded_texts, pa.large_binary()))
            bounds = encoded.bounds // self.dtype.itemsize
        ids = np.insert(
            np.frombuffer(encoded.data, self.dtype), bounds[1:], self.end_id
        )
        return ids, bounds + np.arange(len(bounds))

    def _look_up(self, words: np.ndarray) -> pa.Array:
        if len(self.known_words) > WORD_CACHE_SIZE:
            self.known_words.clear()
        encodings = np.fromiter(map(self.known_words.get, words), object, len(words))
        cache_misses = np.flatnonzero(np.equal(encodings, None))
        for batch in np.split(
            cache_misses, range(WORDS_PER_CALL, len(cache_misses), WORDS_PER_CALL)
        ):
            encodings[batch] = self._encode_each(words[batch])
        self.known_words.update(zip(words[cache_misses], encodings[cache_misses]))
        return pa.array(encodings, pa.large_binary())

    def _encode_each(self, words: np.ndarray) -> np.ndarray:
        """Encode words in one call, falling back to per-word calls unless each yields exactly one separator token."""
        ids = self._encode(WORD_SEPARATOR.join([*words, b""]))
        sep_ids = self._encode(WORD_SEPARATOR)
        if len(sep_ids) != 1 or len(
            sep_positions := np.flatnonzero(ids == sep_ids)
        ) != len(words):
            return np.array([self._encode(word).tobytes() for word in words], object)
        return blobs(
            np.delete(ids, sep_positions),
            np.append(0, sep_positions - np.arange(len(words))),
        ).to_numpy(zero_copy_only=False)

    def _encode(self, text: bytes) -> np.ndarray:
        (encoding,) = self.tokenizer.encode_batch_fast(
            [text.decode(errors="replace")], add_special_tokens=False
        )
        return np.array(encoding.ids, self.dtype)


def _pretokenize(texts: TextBuffer) -> WordSpans:
    """Split into words, lowercasing initials and detaching punctuation after letters to get far fewer distinct words."""
    split_points = (
        np.flatnonzero(texts.flags(LETTERS)[:-1] & texts.flags(PUNCTUATION)[1:]) + 1
    )
    starts, ends = find_true_runs(
        texts.flags(WORD_BYTES), np.concatenate([texts.bounds, split_points])
    )
    data = np.frombuffer(texts.data + b" ", np.uint8).copy()
    initials = starts[data[starts + 1] < FIRST_COMBINING_BYTE]
    data[initials] = np.frombuffer(data[initials].tobytes().lower(), np.uint8)
    return WordSpans(
        data.tobytes(), starts, ends, np.searchsorted(starts, texts.bounds)
    )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a URI to the Arrow filesystem and path used by tasks, mapping Hadoop's ``s3a`` scheme to ``s3``."""
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


def _write_shard(
    batches: Iterator[pa.RecordBatch], uri: str, encoder: _Encoder
) -> pa.RecordBatch:
    """Stream the documents into a shard and return its manifest row."""
    fs, output_dir = _resolve_filesystem(uri)
    fs.create_dir(output_dir)
    shard_id = TaskContext.get().partitionId()
    name = f"shard-{shard_id:06d}-{uuid4().hex}"
    doc_ids, lengths = [], [0]
    with fs.open_output_stream(f"{output_dir}/{name}.tokens") as tokens_file:
        for batch in batches:
            doc_ids.extend(batch["doc_id"].to_pylist())
            for _, texts in iter_text_chunks(batch["text"]):
                ids, bounds = encoder(texts)
                tokens_file.write(ids.tobytes())
                lengths.extend(np.diff(bounds).tolist())
    offsets = np.cumsum(lengths).astype("<u8")
    with fs.open_output_stream(f"{output_dir}/{name}.offsets") as offsets_file:
        offsets_file.write(offsets.tobytes())
    doc_id_array = pa.array(doc_ids, batch["doc_id"].type)
    pq.write_table(
        pa.table({"doc_id": doc_id_array}),
        f"{output_dir}/{name}.documents",
        filesystem=fs,
    )
    counts = {"n_documents": len(doc_ids), "n_tokens": int(offsets[-1])}
    manifest_row = {
        "shard": shard_id,
        "name": name,
        "dtype": encoder.dtype.str,
        **counts,
    }
    return pa.RecordBatch.from_pylist([manifest_row]).append_column(
        "first_doc_id", doc_id_array[:1]
    )


def _read_shard(
    uri: str, shard: dict, to_column: Callable[[np.ndarray, np.ndarray], pa.Array]
) -> Iterator[pa.RecordBatch]:
    fs, input_dir = _resolve_filesystem(uri)
    path = f"{input_dir}/{shard['name']}"
    dtype = np.dtype(shard["dtype"])
    open_file = pa.memory_map if isinstance(fs, LocalFileSystem) else fs.open_input_file
    with open_file(f"{path}.documents") as documents_file, open_file(
        f"{path}.offsets"
    ) as offsets_file:
        doc_ids = (
            pq.ParquetFile(documents_file)
            .read(use_threads=False)["doc_id"]
            .combine_chunks()
        )
        offsets = np.frombuffer(offsets_file.read_buffer(), "<u8").astype(np.int64)
    with open_file(f"{path}.tokens") as tokens_file:
        if (
            tokens_file.size() != shard["n_tokens"] * dtype.itemsize
            or len(offsets) != shard["n_documents"] + 1
        ):
            raise ValueError(
                f"The files of {path} don't have the size that the manifest gives."
            )
        for row_slice in batch_slices(np.diff(offsets), CHUNK_TOKENS):
            bounds = offsets[row_slice.start : row_slice.stop + 1]
            tokens_file.seek(bounds[0] * dtype.itemsize)
            ids = np.frombuffer(
                tokens_file.read_buffer((bounds[-1] - bounds[0]) * dtype.itemsize),
                dtype,
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[row_slice],
                    "start": shard["base"] + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "ids": to_column(ids.astype("<i4"), bounds - bounds[0]),
                }
            )
