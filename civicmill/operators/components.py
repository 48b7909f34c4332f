"""Connected components of a graph represented as an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicmill.operators.joins import Lookup, estimate_total_bytes
from civicmill.sources.scratch import materialize_with_metrics


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> Lookup:
    """Map each ``node`` to its ``root``, the smallest node in its component.

    Nodes may be of any orderable type. Roots, including isolated nodes, are omitted from the result.

    In each iteration, every node takes its smallest neighbor as its parent and shortcuts to its
    grandparent, and all other edges are relinked to their endpoints' parents (Liu and Tarjan, "Simple
    Concurrent Labeling Algorithms for Connected Components", 2019). The edge count never grows, and a
    chain of n nodes converges in about log n iterations.
    """
    edges = edges.select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("root"),
    )
    edges = edges.withColumn("moved", F.lit(True))
    while True:
        deduped_df = edges.groupBy("node", "root").agg(F.max("moved").alias("moved"))
        stored_df, metrics = materialize_with_metrics(
            deduped_df,
            "edges",
            moved=F.count_if("moved"),
            size=estimate_total_bytes(deduped_df),
        )
        edges = stored_df.filter(F.col("node") != F.col("root")).drop("moved")
        if metrics["moved"] == 0:
            return Lookup(edges, ("node",), metrics["size"])
        edges = _propagate_roots(edges, metrics["size"])


def _propagate_roots(edges: DataFrame, size_bytes: int) -> DataFrame:
    """Run one iteration. The parent table is a subset of the edges, so ``size_bytes`` is an upper bound on its size."""
    parents = Lookup(
        edges.groupBy("node").agg(F.min("root").alias("parent")), ("node",), size_bytes
    )
    joined_df = parents.join(edges, spread_by="root")
    joined_df = parents.renamed(node="root", parent="root_parent").join(
        joined_df, spread_by="node"
    )
    new_src = F.when(F.col("root") == F.col("parent"), F.col("node")).otherwise(
        F.col("parent")
    )
    new_dst = F.coalesce("root_parent", "root")
    return joined_df.select(
        F.greatest(new_src, new_dst).alias("node"),
        F.least(new_src, new_dst).alias("root"),
        ((new_src != F.col("node")) | (new_dst != F.col("root"))).alias("moved"),
    )
