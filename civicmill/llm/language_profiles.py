"""Per-language text likelihoods from a naive Bayes model over the byte trigrams of words."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicmill.llm.arrays import lists, segment_sums
from civicmill.llm.texts import TextBuffer, map_texts, make_text_udf, iter_text_chunks
from civicmill.sources.scratch import store

UNDETERMINED = "und"

# Number of trigram hash buckets. Bucket 0 holds uninformative trigrams and is ignored.
BUCKETS = 1 << 16

# Translation table that lowercases A-Z and maps non-letter ASCII characters to spaces.
LETTERS_ONLY_TABLE = bytes(
    value if value > 127 or chr(value).isalpha() else ord(" ") for value in range(256)
).lower()


class LanguageProfiles(NamedTuple):
    """Log probabilities of every trigram bucket for each of the sorted ``languages``."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray


def learn_profiles(
    docs: DataFrame, max_languages: int = 256, smoothing_weight: float = 0.01
) -> LanguageProfiles:
    """Train language profiles by counting the trigrams of each full ``text``, grouped by ``lang``.

    Each profile is interpolated with the mean of all profiles by ``smoothing_weight``, so a foreign
    name or quotation can't rule a language out. Rows without a language or letters are ignored; if
    no rows remain, the only language is ``und``. Profiles take half a megabyte each and are broadcast,
    so exceeding ``max_languages`` raises ``ValueError``.
    """
    labelled = docs.select(F.col("lang").cast("string"), "text").dropna()
    partial_counts = map_texts(
        labelled, _count_trigrams, "lang string, bucket long, count long"
    )
    total_counts = store(
        partial_counts.groupBy("lang", "bucket").agg(F.sum("count").alias("count")),
        "trigrams",
    )
    languages = sorted(
        row.lang
        for row in total_counts.select("lang").distinct().take(max_languages + 1)
    )
    if len(languages) > max_languages:
        raise ValueError(
            f"The documents are labelled with more than {max_languages} languages."
        )
    if not languages:
        return LanguageProfiles((UNDETERMINED,), np.zeros((1, BUCKETS)))

    table = total_counts.toArrow()
    counts = np.zeros((len(languages), BUCKETS))
    counts[pc.index_in(table["lang"], pa.array(languages)), table["bucket"]] = table[
        "count"
    ]
    frequencies = counts / counts.sum(axis=1, keepdims=True)
    smoothed = (
        1 - smoothing_weight
    ) * frequencies + smoothing_weight * frequencies.mean(axis=0)
    return LanguageProfiles(
        tuple(languages),
        np.log(smoothed, out=np.zeros_like(smoothed), where=smoothed > 0),
    )


def log_likelihoods(
    spark: SparkSession, profiles: LanguageProfiles, text: Column
) -> Column:
    """Return an array of the text's log likelihood per language, or all zeros if it has no known trigrams.

    Each byte appears in three trigrams, so the sum is divided by three.
    """
    broadcast_profiles = spark.sparkContext.broadcast(profiles.log_probabilities)

    def score_batch(texts: TextBuffer) -> pa.ListArray:
        buckets = _trigram_buckets(texts)
        scores = np.stack(
            [
                segment_sums(profile[buckets], texts.bounds) / 3
                for profile in broadcast_profiles.value
            ],
            axis=1,
        )
        return lists(
            scores.ravel(), np.arange(len(texts) + 1) * len(broadcast_profiles.value)
        )

    return make_text_udf(score_batch, "array<double>")(text)


def _trigram_buckets(texts: TextBuffer) -> np.ndarray:
    """Return the hash bucket of the trigram centred on each byte, or 0 for bytes outside words."""
    current_bytes = np.frombuffer(
        texts.data.translate(LETTERS_ONLY_TABLE), np.uint8
    ).astype(np.uint32)
    prev_bytes = np.roll(current_bytes, 1)
    next_bytes = np.roll(current_bytes, -1)
    is_nonempty = np.diff(texts.bounds) > 0
    prev_bytes[texts.bounds[:-1][is_nonempty]] = next_bytes[
        texts.bounds[1:][is_nonempty] - 1
    ] = ord(" ")
    hashes = (
        (prev_bytes << 16 | current_bytes << 8 | next_bytes) * np.uint32(0x9E3779B1)
    ) >> 16
    return (hashes * (current_bytes != ord(" "))).astype(np.int64)


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            chunks = iter_text_chunks(
                batch["text"].filter(pc.equal(batch["lang"], language))
            )
            counts = sum(
                np.bincount(_trigram_buckets(texts), minlength=BUCKETS)
                for _, texts in chunks
            )
            nonzero_buckets = 1 + np.flatnonzero(counts[1:])
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(nonzero_buckets)),
                    "bucket": nonzero_buckets,
                    "count": counts[nonzero_buckets],
                }
            )
