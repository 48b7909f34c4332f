"""Score texts with an n-gram model whose counts are stored in a log-frequency Bloom filter.

All training n-grams are counted, without pruning. The filter is sharded by hash and uses about
12 bits per distinct n-gram. If its measured size is within the limit, it is broadcast and texts
are scored without a shuffle. Otherwise it stays distributed and lookups are shuffled to its shards.
Both strategies produce the same scores.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from civicmill.llm.arrays import (
    blobs,
    lengths_to_offsets,
    run_offsets,
    hash_to_bucket,
    segment_sums,
)
from civicmill.llm.corpus import total_text_bytes, with_row_keys
from civicmill.llm.frequency_filter import (
    build_filter,
    fingerprints,
    probe_levels,
    quantise,
    dequantise,
)
from civicmill.llm.ngrams import ngrams_by_order, tokenise
from civicmill.llm.texts import TextBuffer, map_texts, make_text_udf, iter_text_chunks
from civicmill.operators.joins import estimate_total_bytes
from civicmill.sources.scratch import materialize_with_metrics

# Bytes of text per filter shard for each n-gram order. Also the size of a text block whose lookups are batched.
SHARD_TEXT_BYTES = 4 << 20

# Number of n-grams a task pre-aggregates before emitting partial counts to the shards.
RUN_NGRAMS = 1 << 21

# Each Python worker holds a copy of a broadcast filter.
MAX_BROADCAST_BYTES = 128 << 20


@dataclass(frozen=True)
class SmoothingConfig:
    """Parameters for Jelinek-Mercer interpolation, with add-one smoothing for unigrams.

    Each order gets ``weight`` of the probability mass, and the next lower order gets the remainder.
    A history with a count of ``half_trust`` gets half that weight, and an unseen history gets none.
    """

    weight: float = 0.5
    half_trust: float = 50.0


@dataclass(frozen=True)
class ModelMetadata:
    """Model parameters that tasks need in addition to the filter bits."""

    order: int
    base: float
    shards: int
    n_tokens: int
    n_types: int

    @property
    def highest_level(self) -> int:
        return int(quantise(np.array(max(self.n_tokens, 1)), self.base))


@dataclass(frozen=True)
class LanguageModel:
    """A trained n-gram model. ``filter`` holds the ``bits`` of each non-empty ``shard`` and their ``size`` in bytes."""

    filter: DataFrame
    size_bytes: int
    shape: ModelMetadata


def train_language_model(
    docs: DataFrame, order: int = 2, base: float = 2.0
) -> LanguageModel:
    """Count the n-grams in every document's full text and quantise the counts to powers of ``base``.

    Tokens are words, with A-Z lowercased, followed by an end-of-text token. Null or empty texts contain
    only that token. Duplicate rows are each counted, and empty input gives a model with no counts.
    """
    num_shards = max(ceil(order * total_text_bytes(docs) / SHARD_TEXT_BYTES), 1)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ngram_batch in _iter_ngram_batches(batches, order):
            for ngram_order, ngrams in enumerate(ngram_batch, 1):
                keys, counts = np.unique(ngrams, return_counts=True)
                shard_ids, offsets = _group_by_shard(keys, num_shards)
                binary_cols = {
                    "keys": blobs(fingerprints(keys), offsets),
                    "counts": blobs(counts.astype(np.uint32), offsets),
                }
                yield pa.record_batch(
                    {
                        "shard": shard_ids,
                        "order": np.full(len(shard_ids), ngram_order),
                        **binary_cols,
                    }
                )

    def build_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ngram_counter = _NgramCounter()
        unigram_counter = _NgramCounter()
        for batch in batches:
            ngram_counter.add(batch)
            unigram_counter.add(batch.filter(batch["order"].to_numpy() == 1))
        (keys, counts), (unigram_keys, unigram_counts) = (
            ngram_counter.totals(),
            unigram_counter.totals(),
        )
        bits = build_filter(keys, quantise(counts, base)).tobytes()
        row = {
            "bits": bits,
            "size": len(bits),
            "n_tokens": int(unigram_counts.sum()),
            "n_types": len(unigram_keys),
        }
        yield pa.RecordBatch.from_pylist([{"shard": batch["shard"][0].as_py(), **row}])

    partial_counts = map_texts(
        docs.select("text"),
        count_ngrams,
        "shard long, order long, keys binary, counts binary",
    )
    output_schema = "shard long, bits binary, size long, n_tokens long, n_types long"
    metric_exprs = {
        name: F.coalesce(F.sum(name), F.lit(0))
        for name in ("size", "n_tokens", "n_types")
    }
    filter_shards, metrics = materialize_with_metrics(
        partial_counts.groupBy("shard").applyInArrow(build_shard, output_schema),
        "filter",
        **metric_exprs
    )
    return LanguageModel(
        filter_shards,
        metrics["size"],
        ModelMetadata(order, base, num_shards, metrics["n_tokens"], metrics["n_types"]),
    )


def with_scores(
    docs: DataFrame,
    model: LanguageModel,
    smoothing: SmoothingConfig = SmoothingConfig(),
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add ``score``, the log10 probability of the full ``text``, including its end-of-text token.

    Null text is scored as empty, duplicate rows get the same score, and empty input gives empty output.
    An existing ``score`` column is replaced; all other columns are preserved.
    """
    if model.size_bytes > max_broadcast_bytes:
        return _score_distributed(docs.drop("score"), model, smoothing)
    metadata = model.shape
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(
        _collect_filter_shards(model)
    )

    def score_batch(texts: TextBuffer) -> pa.Array:
        return _score_texts(
            texts,
            lambda keys: probe_levels(
                *broadcast_filter.value, keys, metadata.highest_level
            ),
            metadata,
            smoothing,
        )

    return docs.drop("score").withColumn(
        "score", make_text_udf(score_batch, "double")("text")
    )


def _iter_ngram_batches(
    batches: Iterable[pa.RecordBatch], order: int
) -> Iterator[list[np.ndarray]]:
    """Yield bounded-size batches of n-grams, with one array per order."""
    buffer, num_buffered = [], 0
    for batch in batches:
        for _, texts in iter_text_chunks(batch["text"]):
            buffer.append(_extract_ngrams(texts, order))
            num_buffered += sum(map(len, buffer[-1]))
            if num_buffered >= RUN_NGRAMS:
                yield [np.concatenate(arrays) for arrays in zip(*buffer)]
                buffer, num_buffered = [], 0
    yield [np.concatenate(arrays) for arrays in zip(*buffer)]


def _extract_ngrams(texts: TextBuffer, order: int) -> list[np.ndarray]:
    return [
        ngrams[is_valid]
        for ngrams, is_valid in ngrams_by_order(tokenise(texts)[0], order)
    ]


def _group_by_shard(
    sorted_keys: np.ndarray, num_shards: int
) -> tuple[np.ndarray, np.ndarray]:
    shard_ids = hash_to_bucket(sorted_keys, num_shards)
    offsets = run_offsets(shard_ids)
    return shard_ids[offsets[:-1]], offsets


def _binary_to_numpy(column: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(TextBuffer.of(column).data, dtype)


class _NgramCounter:
    """Merges partial counts incrementally, so n-grams repeated across batches don't increase memory use."""

    def __init__(self) -> None:
        self._parts, self._unmerged = [], 0

    def add(self, batch: pa.RecordBatch) -> None:
        self._parts.append(
            (
                _binary_to_numpy(batch["keys"], np.uint32),
                _binary_to_numpy(batch["counts"], np.uint32),
            )
        )
        self._unmerged += len(self._parts[-1][0])
        if self._unmerged > RUN_NGRAMS:
            self._parts, self._unmerged = [self.totals()], 0

    def totals(self) -> tuple[np.ndarray, np.ndarray]:
        keys, counts = map(np.concatenate, zip(*self._parts))
        keys, inverse_indices = np.unique(keys, return_inverse=True)
        return keys, np.bincount(inverse_indices, counts)


def _collect_filter_shards(model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Collect all filter shards into one array on the driver and return it with the shard offsets."""
    shard_lengths = np.zeros(model.shape.shards, np.int64)
    for shard_id, size_bytes in model.filter.select("shard", "size").collect():
        shard_lengths[shard_id] = size_bytes // 8
    bitset = np.empty(shard_lengths.sum(), np.uint64)
    offsets = lengths_to_offsets(shard_lengths)
    for shard_id, bits in model.filter.select("shard", "bits").toLocalIterator():
        bitset[offsets[shard_id] : offsets[shard_id + 1]] = np.frombuffer(
            bits, np.uint64
        )
    return bitset, offsets


def _score_texts(
    texts: TextBuffer,
    lookup_levels: Callable[[np.ndarray], np.ndarray],
    metadata: ModelMetadata,
    smoothing: SmoothingConfig,
) -> pa.Array:
    """Score each text. An n-gram is looked up only if both its (n-1)-grams are known, and their counts cap its own."""
    tokens, offsets = tokenise(texts)
    count_by_level = dequantise(metadata.highest_level, metadata.base)

    def estimate_counts(ngrams: np.ndarray) -> np.ndarray:
        inverse_indices, keys = pd.factorize(ngrams)
        return count_by_level[lookup_levels(keys)][inverse_indices]

    counts = estimate_counts(tokens)
    probabilities = np.minimum(
        (counts + 1) / (metadata.n_tokens + metadata.n_types + 1), 1
    )
    for ngrams, is_valid in ngrams_by_order(tokens, metadata.order)[1:]:
        history_counts = np.roll(counts, 1) * is_valid
        counts = np.minimum(counts, history_counts)
        candidates = np.flatnonzero(counts)
        counts[candidates] = np.minimum(
            counts[candidates], estimate_counts(ngrams[candidates])
        )
        weight_per_count = smoothing.weight / (history_counts + smoothing.half_trust)
        probabilities = (
            weight_per_count * counts
            + (1 - weight_per_count * history_counts) * probabilities
        )
    return pa.array(segment_sums(np.log10(probabilities), offsets))


def _score_distributed(
    docs: DataFrame, model: LanguageModel, smoothing: SmoothingConfig
) -> DataFrame:
    """Score texts against the distributed filter, deduplicating n-grams per block to avoid hot keys.

    Each block sends one lookup request per shard. Rows are shuffled into blocks only once, and
    the same blocks are used both to build the requests and to compute the scores.
    """
    metadata = model.shape
    level_dtype = np.min_scalar_type(model.shape.highest_level)
    keyed_docs, key_col = with_row_keys(docs)
    packed = keyed_docs.select(
        F.col(key_col).alias("key"), F.struct("*").dropFields(key_col).alias("row")
    )
    num_blocks = max(
        ceil(packed.agg(estimate_total_bytes(packed)).first()[0] / SHARD_TEXT_BYTES), 1
    )
    bucketed = packed.select(
        F.pmod(F.xxhash64("key"), num_blocks).alias("block"), "row"
    )
    output_schema = bucketed.select(
        "row", F.lit(None).cast("double").alias("score")
    ).schema

    def get_texts(block: pa.Table) -> TextBuffer:
        return TextBuffer.of(pc.struct_field(block["row"], "text"))

    def get_distinct_ngrams(texts: TextBuffer) -> np.ndarray:
        ngrams = np.sort(np.concatenate(_extract_ngrams(texts, metadata.order)))
        return ngrams[run_offsets(ngrams)[:-1]]

    def build_requests(block: pa.Table) -> pa.Table:
        keys = get_distinct_ngrams(get_texts(block))
        shard_ids, offsets = _group_by_shard(keys, metadata.shards)
        block_ids = pa.repeat(block["block"][0], len(shard_ids))
        return pa.table(
            {
                "asker": block_ids,
                "shard": shard_ids,
                "keys": blobs(fingerprints(keys), offsets),
            }
        )

    def probe_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Stream requests against each shard. The row with the shard's bits has a null ``asker``, so it sorts first."""
        shard_cache = {}
        for batch in batches:
            for start, end in pairwise(run_offsets(batch["shard"].to_numpy()).tolist()):
                shard_id = batch["shard"][start].as_py()
                shard_requests = batch[start:end].drop_null()
                if not batch["asker"][start].is_valid:
                    shard_cache = {shard_id: batch["keys"][start].as_py()}
                bitset = np.frombuffer(shard_cache.get(shard_id, b""), np.uint64)
                keys = _binary_to_numpy(shard_requests["keys"], np.uint32)
                levels = probe_levels(
                    bitset,
                    lengths_to_offsets([len(bitset)]),
                    keys.astype(np.uint64),
                    metadata.highest_level,
                )
                offsets = lengths_to_offsets(
                    pc.binary_length(shard_requests["keys"]).to_numpy() // keys.itemsize
                )
                yield shard_requests.drop_columns("keys").append_column(
                    "levels", blobs(levels.astype(level_dtype), offsets)
                )

    def score_block(block: pa.Table, block_responses: pa.Table) -> pa.Table:
        texts = get_texts(block)
        levels = _binary_to_numpy(
            block_responses.sort_by("shard")["levels"], level_dtype
        )
        ngram_index = pd.Index(get_distinct_ngrams(texts))
        scores = _score_texts(
            texts,
            lambda keys: levels[ngram_index.get_indexer(keys)],
            metadata,
            smoothing,
        )
        return pa.table({"row": block["row"], "score": scores}).cast(
            to_arrow_schema(output_schema)
        )

    by_block = bucketed.groupBy("block")
    requests = by_block.applyInArrow(
        build_requests, "asker long, shard long, keys binary"
    )
    requests_with_bits = requests.union(
        model.filter.select(F.lit(None), "shard", "bits")
    )
    by_shard = requests_with_bits.repartition("shard").sortWithinPartitions(
        "shard", "asker"
    )
    responses = map_texts(
        by_shard, probe_shards, "asker long, shard long, levels binary"
    )
    return (
        by_block.cogroup(responses.groupBy("asker"))
        .applyInArrow(score_block, output_schema)
        .select("row.*", "score")
    )
