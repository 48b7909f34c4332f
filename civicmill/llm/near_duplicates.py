"""Near-duplicate document clustering using locality-sensitive hashing (LSH) on DartMinHash signatures.

1. Compute a signature for every text in one scan. Texts with identical shingles collapse into one *node*.
2. Bucket nodes by signature band. Within each bucket, add edges between nodes whose full signatures
   are similar enough. Each connected component is a *candidate group*.
3. Fetch each candidate's text once and add edges within its group based on exact similarity.
   Each connected component is a final cluster.

Buckets and candidate groups are never capped in size or exploded into pairs: see ``group_links``.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicmill.llm.arrays import blobs, lists, hash64, to_struct_array
from civicmill.llm.corpus import with_row_keys
from civicmill.llm.dart_minhash import compute_signatures
from civicmill.llm.group_links import build_spanning_edges
from civicmill.llm.shingles import build_shingle_sets, pairwise_weighted_jaccard
from civicmill.llm.texts import TextBuffer, map_texts, make_text_udf, iter_text_chunks
from civicmill.operators.components import connected_components
from civicmill.operators.joins import Lookup
from civicmill.sources.scratch import (
    store,
    materialize_with_metrics,
    materialize_result,
)

# Buckets with more chunks than this are first pruned of texts that overlap too little with any other.
CROWDED_CHUNKS = 32


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    Two texts are near duplicates if the weighted Jaccard similarity of their shingles is at least
    ``threshold``. With the defaults, the false negative rate is 1 in 20,000 at the threshold and 2 in
    a million at 0.85. Pairs below the threshold never get an edge. ``chunk_rows`` controls task size
    and does not affect accuracy.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 25
    band_rows: int = 5
    seed: int = 0
    chunk_rows: int = 128

    def sign(self, texts: TextBuffer) -> pa.StructArray:
        """Compute each text's 128-bit shingle digest, bucket key per band, and sketch of one byte per coordinate."""
        shingle_sets = build_shingle_sets(texts, self.shingle_words)
        num_hashes = self.bands * self.band_rows
        signatures = compute_signatures(shingle_sets, num_hashes, self.seed)
        offsets = np.arange(len(texts) + 1)
        digest = np.zeros((2, len(texts)), np.uint64)
        entry_hashes = hash64(shingle_sets.element, shingle_sets.weight)
        np.add.at(digest[0], shingle_sets.owner, entry_hashes)
        np.add.at(digest[1], shingle_sets.owner, hash64(entry_hashes))
        return to_struct_array(
            high=digest[0].view(np.int64),
            low=digest[1].view(np.int64),
            buckets=lists(
                signatures.reshape(-1, self.band_rows).sum(axis=1).view(np.int64),
                offsets * self.bands,
            ),
            sketch=blobs(signatures.astype(np.uint8), offsets * num_hashes),
        )

    def might_hold(self, sketches: TextBuffer) -> np.ndarray:
        """Return a mask of pairs whose estimated similarity is at most five standard deviations below the threshold."""
        values = np.frombuffer(sketches.data, np.uint8).reshape(len(sketches), -1)
        num_hashes = values.shape[1]
        min_matches = num_hashes * self.threshold - 5 * sqrt(
            num_hashes * self.threshold * (1 - self.threshold)
        )
        blocks = (
            values[start : start + 32, None] == values
            for start in range(0, len(values), 32)
        )
        return np.concatenate(
            [
                matches.view(np.uint8).sum(axis=2, dtype=np.uint16) >= min_matches
                for matches in blocks
            ]
        )

    def holds(self, texts: TextBuffer) -> np.ndarray:
        """Return a mask of pairs whose exact similarity meets the threshold."""
        return (
            pairwise_weighted_jaccard(build_shingle_sets(texts, self.shingle_words))
            >= self.threshold
        )


def cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each document to a near-duplicate cluster.

    Returns one row per document: ``doc_id``, ``class_id`` (the lowest ID in its cluster),
    ``class_size`` and ``kept``.

    Clusters are transitive, and the first document in each is kept. Full texts are compared. A text
    shorter than one shingle only matches texts with the same words, and all texts with no words,
    including nulls, form one cluster. Rows with duplicate or null IDs are treated as separate
    documents, with null IDs ordered last, so exactly one row per cluster is kept. Empty input
    returns an empty result. Other columns are ignored.
    """
    keyed, key = with_row_keys(docs.select("doc_id", "text"))
    return _materialize_clusters(keyed, key, config).drop("key")


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows kept by ``cluster_near_duplicates``, with all columns unchanged."""
    keyed, key = with_row_keys(docs)
    duplicate_keys = (
        _materialize_clusters(keyed, key, config)
        .filter(~F.col("kept"))
        .select(F.col("key").alias(key))
    )
    return (
        Lookup.of(duplicate_keys, key)
        .join(keyed, "left_anti", spread_by=None)
        .drop(key)
    )


def _materialize_clusters(
    keyed: DataFrame, key: str, config: SimilarityConfig
) -> DataFrame:
    texts = keyed.select(F.col(key).alias("key"), "doc_id", "text")
    return materialize_result(
        keyed.sparkSession, lambda: _assign_clusters(texts, config), "classes"
    )


def _assign_clusters(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    signature_udf = make_text_udf(
        config.sign, "high long, low long, buckets array<long>, sketch binary"
    )
    signatures = store(
        texts.withColumn("signed", signature_udf("text")).select(
            "key", "doc_id", "signed.*"
        ),
        "signatures",
    )
    digest_counts = signatures.groupBy("high", "low").agg(
        F.min("key").alias("node"), F.count("*").alias("copies")
    )
    nodes = Lookup.of(
        digest_counts.filter("copies > 1").drop("copies"), "high", "low"
    ).join(signatures, spread_by="key")
    nodes = nodes.withColumn("node", F.coalesce("node", "key"))

    node_texts = texts.select(
        F.col("key").alias("node"), F.col("text").alias("payload")
    )
    buckets = _find_candidate_buckets(nodes.filter("node = key"), node_texts, config)
    candidate_groups = _find_components(
        build_spanning_edges(buckets, config.might_hold, config.chunk_rows)
    )
    candidates = candidate_groups.table.union(
        candidate_groups.table.select("root", "root").distinct()
    ).toDF("node", "group")
    candidates = candidates.join(
        buckets.select("node", "centrality").distinct(), "node"
    )
    candidate_texts = store(
        Lookup.of(candidates, "node").join(node_texts, "inner", spread_by=None),
        "families",
    )
    clusters = _find_components(
        build_spanning_edges(candidate_texts, config.holds, config.chunk_rows)
    )

    assignments = clusters.join(nodes.select("key", "doc_id", "node"), spread_by="key")
    assignments = store(
        assignments.select("key", "doc_id", F.coalesce("root", "node").alias("root")),
        "rooted",
    )
    cluster_stats = assignments.groupBy("root").agg(
        F.min("doc_id").alias("class_id"), F.count("*").alias("class_size")
    )
    return (
        Lookup.of(cluster_stats.filter("class_size > 1"), "root")
        .join(assignments, spread_by="key")
        .select(
            "key",
            "doc_id",
            F.coalesce("class_id", "doc_id").alias("class_id"),
            F.coalesce("class_size", F.lit(1)).alias("class_size"),
            (F.col("key") == F.col("root")).alias("kept"),
        )
    )


def _find_components(edges: DataFrame) -> Lookup:
    return connected_components(edges, "node", "root")


def _find_candidate_buckets(
    nodes: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the members of every LSH bucket with more than one node, with their sketches as the payload.

    A node's centrality is the total size of its buckets, which is highest for the original of many edited copies.
    """
    entries = nodes.select("node", F.explode("buckets").alias("group"))
    shared_buckets = entries.groupBy("group").count().filter("count > 1")
    is_skewed = F.col("count") > CROWDED_CHUNKS * config.chunk_rows
    members = Lookup.of(shared_buckets, "group").join(
        entries, "inner", spread_by="node", counted_in="count"
    )
    members = members.withColumn(
        "centrality", F.sum("count").over(Window.partitionBy("node"))
    )
    members = members.join(
        nodes.select("node", F.col("sketch").alias("payload")), "node"
    )
    members, metrics = materialize_with_metrics(
        members, "buckets", crowded=F.count_if(is_skewed)
    )
    if not metrics["crowded"]:
        return members.drop("count")
    skewed_nodes = Lookup.of(
        members.filter(is_skewed).select("node").distinct(), "node"
    )
    isolated = Lookup.of(
        _find_isolated_nodes(
            skewed_nodes.join(texts, "left_semi", spread_by=None), config
        ),
        "node",
    )
    remaining = isolated.join(members.filter(is_skewed), "left_anti", spread_by=None)
    return store(
        members.filter(~is_skewed).unionByName(remaining).drop("count"), "buckets"
    )


def _find_isolated_nodes(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the nodes with too many unshared shingles to meet the threshold with any other text.

    Pages that share a template and little else can skew a bucket without being duplicates.
    This lets them be pruned at a cost linear in their size.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, chunk in iter_text_chunks(batch["payload"]):
                sets = build_shingle_sets(chunk, config.shingle_words)
                node = batch["node"][rows].take(sets.owner)
                weight_fraction = sets.weight / sets.totals()[sets.owner]
                yield pa.record_batch(
                    {
                        "shingle": sets.element.view(np.int64),
                        "node": node,
                        "share": weight_fraction,
                    }
                )

    shingles = map_texts(
        texts, explode_shingles, "shingle long, node long, share double"
    )
    doc_freqs = shingles.groupBy("shingle").agg(
        *map(F.expr, ("count(*) texts", "min(node) node", "min(share) share"))
    )
    unshared_weights = (
        doc_freqs.filter("texts = 1").groupBy("node").agg(F.sum("share").alias("share"))
    )
    return unshared_weights.filter(F.col("share") > 1 - config.threshold + 1e-9).select(
        "node"
    )
