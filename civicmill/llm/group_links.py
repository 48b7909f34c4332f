"""Find connected members within arbitrarily large groups without materializing all pairs.

Each task compares the members of a bounded-size *tile* and emits one edge per member. A small group
fits in one tile. A large group is hash-partitioned into chunks, and its most central member, the
pivot, is replicated to every chunk. Members connected to the pivot within their chunk are transitively
connected to each other. Only the unmatched members (``outsider``) must then be compared with the whole
group, in a second pass. A group of duplicates therefore has linear cost, and no connection is lost.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicmill.llm.arrays import run_offsets
from civicmill.llm.corpus import hash_uniform, map_grouped_batches
from civicmill.llm.texts import TextBuffer
from civicmill.operators.joins import Lookup
from civicmill.sources.scratch import materialize_with_metrics

CHUNK_BYTES = 1 << 19

# Small chunks need fewer comparisons, but each additional batch of unmatched members replicates
# the whole group, so second-pass tiles are larger by this factor.
SECOND_TILE_SCALE = 4

Relation = Callable[[TextBuffer], np.ndarray]


def build_spanning_edges(
    members: DataFrame, adjacency_fn: Relation, chunk_rows: int
) -> DataFrame:
    """Return edges (``node``, ``root``) that connect two members if and only if they are transitively related.

    ``members`` has integer ``group``, ``node`` and ``centrality`` columns and a ``payload``, and is scanned several times.
    ``adjacency_fn`` maps a tile's payloads to a symmetric boolean adjacency matrix. Each chunk has about
    ``chunk_rows`` members, or fewer if their payloads exceed ``CHUNK_BYTES``.
    """
    pivot = F.max_by(
        "node", F.col("centrality") + hash_uniform(0, "node", "group")
    ).alias("pivot")
    num_chunks = _parts(chunk_rows, CHUNK_BYTES).alias("chunks")
    large_groups = Lookup.of(
        members.groupBy("group").agg(num_chunks, pivot).filter("chunks > 1"), "group"
    )
    with_chunk_counts = large_groups.join(members, spread_by="node").fillna(
        {"chunks": 1}
    )

    is_pivot = F.col("node").eqNullSafe(F.col("pivot"))
    chunk_id = F.explode(
        F.when(is_pivot, _all_partition_ids("chunks")).otherwise(
            F.array(_node_partition_id("chunks"))
        )
    )
    first_pass_tiles = with_chunk_counts.select(
        "*",
        chunk_id.alias("chunk"),
        F.lit(0).alias("batch"),
        is_pivot.alias("is_pivot"),
    )
    tile_edges, metrics = materialize_with_metrics(
        _build_tile_edges(first_pass_tiles, adjacency_fn),
        "links",
        outsiders=F.count_if("outsider"),
    )
    edges = tile_edges.filter("node != root").select("node", "root")
    if not metrics["outsiders"]:
        return edges
    second_pass_tiles = _build_unmatched_tiles(
        tile_edges.filter("outsider"), members, large_groups.table, chunk_rows
    )
    return edges.unionByName(
        _build_tile_edges(second_pass_tiles, adjacency_fn).select("node", "root")
    )


def _build_unmatched_tiles(
    unmatched: DataFrame, members: DataFrame, large_groups: DataFrame, chunk_rows: int
) -> DataFrame:
    """Build tiles that pair each batch of a group's unmatched members with each chunk of the full group."""
    num_batches = _parts(
        SECOND_TILE_SCALE * chunk_rows, SECOND_TILE_SCALE * CHUNK_BYTES
    )
    chunk_counts = large_groups.select(
        "group", F.ceil(F.col("chunks") / SECOND_TILE_SCALE).alias("chunks")
    )
    unresolved_groups = Lookup.of(
        unmatched.groupBy("group")
        .agg(num_batches.alias("batches"))
        .join(chunk_counts, "group"),
        "group",
    )
    unmatched_rows, candidate_rows = (
        unresolved_groups.join(df, "inner", spread_by="node")
        for df in (unmatched, members)
    )
    member_cols = "group", "node", "payload", F.lit(False).alias("is_pivot")
    unmatched_tiles = unmatched_rows.select(
        *member_cols,
        _node_partition_id("batches").alias("batch"),
        F.explode(_all_partition_ids("chunks")).alias("chunk")
    )
    return unmatched_tiles.union(
        candidate_rows.select(
            *member_cols,
            F.explode(_all_partition_ids("batches")),
            _node_partition_id("chunks")
        )
    )


def _parts(target_rows: int, target_bytes: int) -> Column:
    """Return an aggregate for a group's partition count, capped at half its row count regardless of payload size."""
    row_count = F.count("*")
    total_bytes = F.sum(F.octet_length("payload"))
    return F.ceil(
        F.least(
            F.greatest(row_count / target_rows, total_bytes / target_bytes),
            row_count / 2,
        )
    )


def _node_partition_id(num_partitions_col: str) -> Column:
    return F.pmod(F.xxhash64("node"), F.col(num_partitions_col))


def _all_partition_ids(num_partitions_col: str) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.col(num_partitions_col) - 1)


def _build_tile_edges(tiles: DataFrame, adjacency_fn: Relation) -> DataFrame:
    """Link each member to its component's pivot, or else its lowest node, so overlapping groups yield the same edges.

    Members not connected to their tile's pivot are also returned, with their payloads.
    """

    def build_edges(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        rows = batch.sort_by(
            [("tile", "ascending"), ("is_pivot", "descending"), ("node", "ascending")]
        )
        payloads = TextBuffer.of(rows["payload"])
        is_pivot = rows["is_pivot"].to_numpy(zero_copy_only=False)
        roots = np.arange(len(rows))
        is_unmatched = np.zeros(len(rows), bool)
        for start, end in pairwise(run_offsets(rows["tile"].to_numpy()).tolist()):
            roots[start:end] = start + _find_component_roots(
                adjacency_fn(payloads.part(start, end))
            )
            is_unmatched[start:end] = is_pivot[start] & (roots[start:end] != start)
        with_roots = rows.append_column("root", rows["node"].take(roots)).append_column(
            "outsider", pa.array(is_unmatched)
        )
        yield with_roots.drop_columns(["tile", "is_pivot"]).filter(
            is_unmatched | (roots != np.arange(len(rows)))
        )

    tile_id = F.xxhash64("group", "chunk", "batch").alias("tile")
    payload = F.col("payload").cast("binary")
    output_schema = "group long, node long, payload binary, root long, outsider boolean"
    edges = map_grouped_batches(
        tiles.select(tile_id, "group", "node", "is_pivot", payload),
        "tile",
        build_edges,
        output_schema,
    )
    return edges.withColumn("payload", F.when(F.col("outsider"), F.col("payload")))


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest index in each member's connected component, using breadth-first search."""
    roots = np.arange(len(adjacency))
    np.fill_diagonal(adjacency, False)
    unvisited = adjacency.any(axis=1)
    while unvisited.any():
        root = unvisited.argmax()
        frontier = [root]
        while len(frontier):
            roots[frontier], unvisited[frontier] = root, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return roots
