"""Mix sources to target weights in fixed-size word blocks, using built-in Spark functions.

1. Each source's target is its share of the budget, capped by a maximum number of passes over its words.
2. Blocks are allocated by the Sainte-Lague method, one per seat. Consecutive seats form a shard,
   so every shard has an integer quota per source that approximates the weights.
3. Each source's documents are concatenated in a seeded order, once per pass, and split into blocks.
   The allocated number of blocks enters the mix, and seeded sampling assigns them to shard quotas.

No word is repeated until all words of its source are used, and at most one document per source is
partially included. Only document sizes are shuffled, never their text.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicmill.llm.apportionment import (
    allocate_capped_shares,
    with_running_total,
    allocate_sainte_lague,
)
from civicmill.llm.corpus import hash_uniform, unique_column_name, with_row_keys
from civicmill.llm.texts import WORD_CHARACTER
from civicmill.operators.joins import Lookup
from civicmill.operators.ranking import asc_nulls_last_order, add_row_numbers
from civicmill.sources.scratch import (
    store,
    materialize_with_metrics,
    materialize_result,
)


@dataclass(frozen=True)
class MixConfig:
    """Mix settings. The output has ``budget`` times the corpus word count and uses each word at most ``max_passes`` times."""

    budget: float = 1.5
    max_passes: int = 2
    block_words: int = 256
    shard_blocks: int = 4096
    seed: int = 0


class MixPlan(NamedTuple):
    """The result of ``plan_source_mix``.

    - ``documents``: each input row's ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and words ``taken``
    - ``quotas``: the number of ``blocks`` per ``shard`` and ``source``
    - ``pieces``: spans per ``shard`` and ``seat``: ``n_words`` of ``doc_id`` from ``first_word``, at block offset ``place``
    """

    documents: DataFrame
    quotas: DataFrame
    pieces: DataFrame


def assign_round_robin_weights(docs: DataFrame, weight_cycle: list[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``weight_cycle``, round-robin in source order with nulls last."""
    sources = add_row_numbers(
        docs.select("source").distinct(), asc_nulls_last_order("source")
    )
    return sources.select(
        "source",
        F.lit(weight_cycle)[(F.col("place") - 1) % len(weight_cycle)].alias("weight"),
    )


def plan_source_mix(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> MixPlan:
    """Plan a document mix according to the ``weight`` of each ``source``.

    The plan depends on the seed, but not on partitioning. Null or empty texts have size 0 and are
    never sampled. A null source is treated as a regular source. Sources without a positive weight get
    no allocation, and those with multiple weights use the highest. Rows with duplicate or null IDs
    are treated as separate documents. Empty input gives an empty mix. Other columns are ignored.
    """
    plan = _build_plan(
        *with_row_keys(docs.select("doc_id", "source", "text"), "source"),
        weights,
        config,
    )
    return MixPlan(plan.documents.drop("key"), plan.quotas, plan.pieces)


def resample_documents(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return each row, unchanged, as many times as ``plan_source_mix`` samples it.

    Texts are never split, so a partially sampled document is rounded to the nearest whole number of copies.
    """
    keyed_docs, key_col = with_row_keys(docs, "source")
    copies_col = unique_column_name(keyed_docs, "copies")

    def count_copies() -> DataFrame:
        sampled = _build_plan(keyed_docs, key_col, weights, config).documents.filter(
            "taken > 0"
        )
        return sampled.select(
            F.col("key").alias(key_col),
            F.round(F.col("taken") / F.col("size")).cast("int").alias(copies_col),
        )

    copy_counts = Lookup.of(
        materialize_result(docs.sparkSession, count_copies, "copies"), key_col
    )
    selected_docs = copy_counts.join(keyed_docs, "inner", spread_by=None)
    return selected_docs.withColumn(
        copies_col, F.explode(F.array_repeat(F.lit(0), F.col(copies_col)))
    ).drop(key_col, copies_col)


def _build_plan(
    docs: DataFrame, key_col: str, weights: DataFrame, config: MixConfig
) -> MixPlan:
    """Build the mix plan, wrapping ``source`` in a struct internally to make it a null-safe join key."""
    source_key = F.struct(F.col("source").alias("name")).alias("source")
    source_name = F.col("source.name").alias("source")
    word_count = F.regexp_count(
        F.coalesce("text", F.lit("")), F.lit(f"{WORD_CHARACTER}+")
    ).cast("long")
    doc_sizes = docs.select(
        F.col(key_col).alias("key"), "doc_id", source_key, word_count.alias("size")
    )
    doc_sizes, corpus_metrics = materialize_with_metrics(
        doc_sizes, "sizes", words=F.coalesce(F.sum("size"), F.lit(0))
    )

    source_weights = weights.groupBy(source_key).agg(
        F.max(F.col("weight").cast("double")).alias("weight")
    )
    sources = (
        doc_sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .join(source_weights, "source", "left")
    )
    allocation_cols = {
        "weight": F.greatest("weight", F.lit(0.0)),
        "cap": F.col("source_size") * config.max_passes,
    }
    sources = allocate_capped_shares(
        sources.withColumns(allocation_cols), config.budget * corpus_metrics["words"]
    )
    sources = sources.select(
        "source",
        "source_size",
        "target",
        (F.col("target") / config.block_words).alias("claim"),
    )
    sources, target_metrics = materialize_with_metrics(
        sources, "targets", blocks=F.coalesce(F.sum("claim"), F.lit(0))
    )

    seats = store(
        allocate_sainte_lague(sources, int(target_metrics["blocks"] + 0.5)), "seats"
    )
    seats = seats.withColumn("shard", F.floor(F.col("seat") / config.shard_blocks))
    doc_offsets = with_running_total(
        doc_sizes,
        F.col("size"),
        hash_uniform(config.seed, "key"),
        ["key"],
        ["source"],
        "offset",
    )
    doc_offsets = store(
        Lookup.of(sources.drop("claim"), "source").join(doc_offsets, spread_by="key"),
        "placed",
    )
    spans = _split_at_block_boundaries(doc_offsets, config).join(
        _sample_blocks(seats, config.seed), ["source", "block"]
    )

    sampled_word_counts = spans.groupBy("key").agg(F.sum("n_words").alias("taken"))
    documents = doc_offsets.join(sampled_word_counts, "key", "left").fillna(
        {"taken": 0}
    )
    return MixPlan(
        documents.select(
            "key", "doc_id", source_name, "size", "source_size", "target", "taken"
        ),
        seats.groupBy("shard", source_name).agg(F.count("*").alias("blocks")),
        spans.select(
            "shard", "seat", "place", source_name, "doc_id", "first_word", "n_words"
        ),
    )


def _sample_blocks(seats: DataFrame, seed: int) -> DataFrame:
    """Assign each seat a ``block`` from its source, sampled without replacement."""
    blocks = seats.select("source", F.col("turn").alias("block"))
    permuted_blocks = with_running_total(
        blocks,
        F.lit(1),
        hash_uniform(seed, "source", "block"),
        ["block"],
        ["source"],
        "turn",
    )
    return seats.join(permuted_blocks, ["source", "turn"])


def _split_at_block_boundaries(doc_offsets: DataFrame, config: MixConfig) -> DataFrame:
    """Repeat each document once per pass and split it into spans at its source's block boundaries."""
    block_size = config.block_words
    pass_starts = F.array(
        *(
            F.col("offset") + pass_index * F.col("source_size")
            for pass_index in range(config.max_passes)
        )
    )
    doc_passes = (
        doc_offsets.filter("size > 0")
        .withColumn("start", F.explode(pass_starts))
        .withColumn("end", F.expr("start + size"))
    )
    doc_blocks = doc_passes.withColumn(
        "block",
        F.explode(
            F.expr(f"sequence(start div {block_size:d}, (end - 1) div {block_size:d})")
        ),
    )
    block_start = F.col("block") * block_size
    span_start = F.greatest("start", block_start)
    span_end = F.least("end", block_start + block_size)
    span_cols = {
        "place": span_start - block_start,
        "first_word": span_start - F.col("start"),
        "n_words": span_end - span_start,
    }
    return doc_blocks.withColumns(span_cols).select(
        "key", "doc_id", "source", "block", *span_cols
    )
