"""A fastText-style text classifier using averaged word and character n-gram embeddings.

Based on Joulin et al., "Bag of Tricks for Efficient Text Classification" (2017). Features are
hashed into an embedding table. A word's vector is the mean of its own embedding and those of its
character n-grams. A document's vector is the mean over its words and word bigrams, and a softmax layer
converts it to class probabilities. All bigrams that repeat the same word share one feature, so
consecutive repetition is detected even for out-of-vocabulary words.

Tasks run stochastic gradient descent (SGD) on shards of the examples, and their models are averaged
after every round.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicmill.llm.arrays import (
    expand_indices,
    lists,
    hash64,
    parent_indices,
    hash_to_bucket,
)
from civicmill.llm.corpus import sample_labelled_docs
from civicmill.llm.ngrams import extend
from civicmill.llm.texts import (
    CONTINUATION_BYTES,
    TextBuffer,
    hash_ranges,
    make_text_udf,
)
from civicmill.sources.scratch import scratch_scope, materialize_with_metrics

CHAR_NGRAM_SIZES = (3, 4)


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and hyperparameters for training on at most ``max_examples`` labelled documents."""

    classes: int = 2
    buckets: int = 1 << 17
    dimensions: int = 8
    max_examples: int = 8192
    examples_per_task: int = 1024
    rounds: int = 3
    steps_per_round: int = 3000
    learning_rate: float = 0.2
    seed: int = 0


class Classifier(NamedTuple):
    """Model parameters: an embedding per feature bucket, and softmax weights and a bias per class."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    config: TrainingConfig = TrainingConfig(),
) -> Classifier:
    """Train a classifier to predict ``label_col``, a column of ``labels`` with values from 0 to ``classes - 1``.

    Features come only from ``text``. Null IDs and invalid labels are ignored, and a duplicate ID
    counts once, with its lowest label. With no examples, all classes are equally likely. The
    result depends on the seed, but not on partitioning.
    """
    rng = np.random.default_rng(config.seed)
    model = Classifier(
        np.zeros((config.buckets, config.dimensions), np.float32),
        rng.normal(
            0, config.dimensions**-0.5, (config.dimensions, config.classes)
        ).astype(np.float32),
        np.zeros(config.classes, np.float32),
    )
    valid_labels = labels.filter(
        F.col(label_col).cast("int").between(0, config.classes - 1)
    )
    with scratch_scope(docs.sparkSession):
        sample = sample_labelled_docs(
            docs, valid_labels, label_col, config.max_examples, config.seed
        )
        sample, metrics = materialize_with_metrics(
            sample, "examples", rows=F.count("*")
        )
        if num_shards := ceil(metrics["rows"] / config.examples_per_task):
            shards = sample.withColumn(
                "share", F.pmod(F.hash("doc_id", F.lit(config.seed)), num_shards)
            )
            for round_number in range(config.rounds):
                model = _run_averaging_round(
                    shards.repartitionByRange(num_shards, "share"),
                    model,
                    config,
                    round_number,
                )
    return model


def with_probabilities(docs: DataFrame, model: Classifier) -> DataFrame:
    """Add a ``probabilities`` array with one entry per class, computed from the full ``text``.

    Averaging and the output layer are both linear, so the embeddings are premultiplied by the output
    weights and only ``buckets * classes`` values are broadcast. Null or empty text is scored by the bias
    alone. Duplicate rows get the same scores, and empty input stays empty. Other columns pass through,
    except that an existing ``probabilities`` column is replaced.
    """
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(
        (model.embeddings @ model.output).T.copy()
    )
    bias = model.bias

    def classify(texts: TextBuffer) -> pa.ListArray:
        features = _Features.of(texts, broadcast_weights.value.shape[1])
        logits = (
            np.stack(
                [features.average(weights) for weights in broadcast_weights.value],
                axis=1,
            )
            + bias
        )
        return lists(_softmax(logits).ravel(), np.arange(len(texts) + 1) * len(bias))

    return docs.withColumn(
        "probabilities", make_text_udf(classify, "array<double>")("text")
    )


@dataclass(frozen=True)
class _Features:
    """Hashed features for a batch of texts. Subword features are computed once per distinct word."""

    word_bounds: np.ndarray
    word_type: np.ndarray
    subword_type: np.ndarray
    subword_bucket: np.ndarray
    pair_text: np.ndarray
    pair_bucket: np.ndarray

    @classmethod
    def of(cls, texts: TextBuffer, num_buckets: int) -> _Features:
        words = texts.words()
        word_type, vocabulary = words.numbered()
        padded_vocab = TextBuffer.of(vocabulary).padded()
        word_hashes = hash64(
            hash_ranges(
                padded_vocab.data, padded_vocab.bounds[:-1], padded_vocab.bounds[1:]
            )
        )
        char_offsets = np.append(
            np.flatnonzero(~padded_vocab.flags(CONTINUATION_BYTES)),
            len(padded_vocab.data),
        )
        first_char_idx = np.searchsorted(char_offsets, padded_vocab.bounds)
        subwords = [(np.arange(len(padded_vocab)), word_hashes)]
        for size in CHAR_NGRAM_SIZES:
            vocab_idx, offsets = expand_indices(
                np.maximum(np.diff(first_char_idx) - size + 1, 0)
            )
            starts = first_char_idx[vocab_idx] + offsets
            subwords.append(
                (
                    vocab_idx,
                    hash_ranges(
                        padded_vocab.data,
                        char_offsets[starts],
                        char_offsets[starts + size],
                    ),
                )
            )
        subword_type, subword_hash = map(np.concatenate, zip(*subwords))

        text_idx = parent_indices(words.bounds)
        bigram_starts = np.flatnonzero(text_idx[:-1] == text_idx[1:])
        left = word_hashes[word_type[bigram_starts]]
        right = word_hashes[word_type[bigram_starts + 1]]
        pair_bucket = hash_to_bucket(extend(left, right) * (left != right), num_buckets)
        return cls(
            words.bounds,
            word_type,
            subword_type,
            hash_to_bucket(subword_hash, num_buckets),
            text_idx[bigram_starts],
            pair_bucket,
        )

    def average(self, bucket_values: np.ndarray) -> np.ndarray:
        """Average the per-bucket values over each text's words and bigrams."""
        word_counts = np.diff(self.word_bounds)
        word_means = np.bincount(
            self.subword_type, bucket_values[self.subword_bucket]
        ) / np.bincount(self.subword_type)
        word_sums = np.bincount(
            parent_indices(self.word_bounds),
            word_means[self.word_type],
            len(word_counts),
        )
        bigram_sums = np.bincount(
            self.pair_text, bucket_values[self.pair_bucket], len(word_counts)
        )
        return (word_sums + bigram_sums) / np.maximum(2 * word_counts - 1, 1)

    def shares(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a single text's distinct buckets and the weight each has in ``average``."""
        subword_weights = np.bincount(self.word_type) / np.bincount(self.subword_type)
        weights = np.concatenate(
            [subword_weights[self.subword_type], np.ones(len(self.pair_bucket))]
        )
        buckets, inverse = np.unique(
            np.concatenate([self.subword_bucket, self.pair_bucket]), return_inverse=True
        )
        return buckets.astype(np.int32), (
            np.bincount(inverse, weights) / max(weights.sum(), 1)
        ).astype(np.float32)


def _run_averaging_round(
    shards: DataFrame, model: Classifier, config: TrainingConfig, round_number: int
) -> Classifier:
    """Train one model per shard and average them, collecting at most ``max_examples / examples_per_task`` models."""
    broadcast_params = shards.sparkSession.sparkContext.broadcast(tuple(model))

    def train_shard(examples: pa.Table) -> pa.Table:
        local_model = Classifier(*(param.copy() for param in broadcast_params.value))
        _run_sgd(local_model, examples.sort_by("doc_id"), config, round_number)
        return pa.table(
            {
                "share": examples["share"][:1],
                "parts": [[param.tobytes() for param in local_model]],
            }
        )

    shard_models = sorted(
        shards.groupBy("share")
        .applyInArrow(train_shard, "share int, parts array<binary>")
        .collect()
    )
    broadcast_params.destroy()
    param_groups = zip(
        *(
            [np.frombuffer(param, np.float32) for param in row.parts]
            for row in shard_models
        )
    )
    return Classifier(
        *(
            (sum(params) / len(params)).reshape(initial.shape)
            for params, initial in zip(param_groups, model)
        )
    )


def _run_sgd(
    model: Classifier, examples: pa.Table, config: TrainingConfig, round_number: int
) -> None:
    """Update the model in place, one example per step, with a learning rate that decays to 0 over all rounds.

    The embedding update is scaled so that the document vector moves the same distance regardless of
    its feature count. Otherwise long documents would contribute very little to training.
    """
    (embeddings, output, bias), texts, labels = (
        model,
        TextBuffer.of(examples["text"]),
        examples["label"].to_numpy(),
    )
    inputs = [
        _Features.of(texts.part(row, row + 1), config.buckets).shares()
        for row in range(len(texts))
    ]
    rng = np.random.default_rng([config.seed, round_number])
    epochs = [
        rng.permutation(len(texts))
        for _ in range(ceil(config.steps_per_round / len(texts)))
    ]
    for step, row in enumerate(
        np.concatenate(epochs)[: config.steps_per_round].tolist()
    ):
        learning_rate = config.learning_rate * (
            1 - (round_number + step / config.steps_per_round) / config.rounds
        )
        buckets, weights = inputs[row]
        vectors = embeddings.take(buckets, axis=0)
        doc_vector = weights @ vectors
        error = _softmax(doc_vector @ output + bias)
        error[labels[row]] -= 1
        if len(buckets):
            embeddings[buckets] = vectors - np.outer(
                weights, learning_rate / (weights @ weights) * (output @ error)
            )
        output -= (
            learning_rate / (1 + doc_vector @ doc_vector) * np.outer(doc_vector, error)
        )
        bias -= learning_rate * error


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
