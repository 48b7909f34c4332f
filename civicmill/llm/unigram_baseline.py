"""An exact unigram model with add-one smoothing, used as a baseline for other models' scores.

The vocabulary grows with the corpus, so it is split by frequency. The few frequent tokens use a
broadcast lookup. The rest use a join, and none of them is frequent enough in the training
data to be a hot key. Tokens are identified by their 64-bit hashes.
"""

from collections.abc import Iterator
from itertools import batched
from math import log10

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicmill.llm.arrays import (
    lengths_to_offsets,
    count_true,
    lists,
    to_struct_array,
    segment_sums,
)
from civicmill.llm.corpus import unique_column_name
from civicmill.llm.ngrams import tokenise
from civicmill.llm.texts import TextBuffer, map_texts, make_text_udf, iter_text_chunks
from civicmill.sources.scratch import store, materialize_with_metrics

# Number of text chunks a task pre-aggregates before emitting partial counts.
CHUNKS_PER_MERGE = 32


def add_baseline_scores(
    docs: DataFrame, train_docs: DataFrame, max_frequent: int = 1 << 23
) -> DataFrame:
    """Replace ``text`` with ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score``.

    The score is the sum of log10((c + 1) / (N + V + 1)) over the text's tokens, where c is the token's
    training count, N the total number of training tokens and V the vocabulary size. A token is
    frequent if c >= N / ``max_frequent``, so at most ``max_frequent`` tokens are broadcast.

    Null text is treated as empty and has only the end token. Duplicate rows are each scored, and each
    counted in training. Other columns are preserved unless their names collide with an output column.
    """
    partial_counts = map_texts(
        train_docs.select("text"), _count_tokens, "token long, count long"
    )
    counts = partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
    counts, totals = materialize_with_metrics(
        counts,
        "tokens",
        tokens=F.coalesce(F.sum("count"), F.lit(0)),
        types=F.count("*"),
    )
    is_frequent = F.col("count") >= totals["tokens"] / max_frequent
    frequent_counts = counts.where(is_frequent).toArrow()
    weights = np.append(np.log10(frequent_counts["count"].to_numpy() + 1), 0)
    lookup_bc = docs.sparkSession.sparkContext.broadcast(
        (pd.Index(frequent_counts["token"].to_numpy()), weights)
    )

    def score_frequent_tokens(texts: TextBuffer) -> pa.StructArray:
        (index, weights), (tokens, bounds) = lookup_bc.value, tokenise(texts)
        positions = index.get_indexer(tokens.view(np.int64))
        rare_tokens = lists(
            tokens[positions < 0].view(np.int64),
            lengths_to_offsets(count_true(positions < 0, bounds)),
        )
        return to_struct_array(
            tokens=np.diff(bounds),
            weight=segment_sums(weights[positions], bounds),
            rare=rare_tokens,
        )

    key_col, frequent_col, rare_col = (
        unique_column_name(docs, name) for name in ("row_key", "frequent", "rare")
    )
    frequent_scores = make_text_udf(
        score_frequent_tokens, "tokens long, weight double, rare array<long>"
    )("text")
    scored_df = store(
        docs.withColumns(
            {frequent_col: frequent_scores, key_col: F.monotonically_increasing_id()}
        ).drop("text"),
        "looked-up",
    )
    rare_df = scored_df.select(
        key_col, F.explode(f"{frequent_col}.rare").alias("token")
    ).join(counts.where(~is_frequent), "token")
    exact_weight = F.sum(F.log10(F.col("count") + 1).cast("decimal(18, 15)")).cast(
        "double"
    )
    rare_scores_df = rare_df.groupBy(key_col).agg(
        F.struct(F.count("*").alias("known"), exact_weight.alias("weight")).alias(
            rare_col
        )
    )

    n_tokens = F.col(f"{frequent_col}.tokens")
    weight = F.col(f"{frequent_col}.weight") + F.coalesce(
        f"{rare_col}.weight", F.lit(0)
    )
    baseline_columns = {
        "n_tokens": n_tokens,
        "n_known": n_tokens
        - F.size(f"{frequent_col}.rare")
        + F.coalesce(f"{rare_col}.known", F.lit(0)),
        "train_tokens": F.lit(totals["tokens"]).cast("long"),
        "base_score": weight - n_tokens * log10(totals["tokens"] + totals["types"] + 1),
    }
    return (
        scored_df.join(rare_scores_df, key_col, "left")
        .withColumns(baseline_columns)
        .drop(key_col, frequent_col, rare_col)
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunks = (
        texts for batch in batches for _, texts in iter_text_chunks(batch["text"])
    )
    for chunk_counts in batched(
        (np.unique(tokenise(texts)[0], return_counts=True) for texts in chunks),
        CHUNKS_PER_MERGE,
    ):
        tokens, counts = map(np.concatenate, zip(*chunk_counts))
        tokens, inverse = np.unique(tokens, return_inverse=True)
        yield pa.record_batch(
            {
                "token": tokens.view(np.int64),
                "count": np.bincount(inverse, counts).astype(np.int64),
            }
        )
