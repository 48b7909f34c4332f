"""Segment properties by the mix of city services that they need."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicmill.functions.labels import most_frequent, decode
from civicmill.operators.columns import alias_columns
from civicmill.operators.joins import Lookup, estimate_total_bytes
from civicmill.operators.ranking import desc_nulls_last_order
from civicmill.sources.scratch import (
    store,
    materialize_with_metrics,
    materialize_result,
)

# K-means has converged once at most this fraction of the properties would change segment.
CONVERGENCE_TOLERANCE = 0.01

# Distances are summed in fixed point at this precision, so that identical mixes get identical distances.
DISTANCE_UNIT = 1e-15


def segment_by_agency_mix(
    requests: DataFrame, lots: DataFrame, num_segments: int = 6, min_requests: int = 5
) -> DataFrame:
    """Return the ``top_agency`` and ``segment`` of each property with enough ``requests`` that have an agency.

    A property's mix is each agency's share of those requests. The most common top agencies are initialised
    with one segment each and all others share the last; Lloyd's k-means iterations then refine the assignment.
    Mixes and centroids are stored with one row per agency, so any number of agencies is supported.
    """

    def run_kmeans() -> DataFrame:
        counts = (
            requests.groupBy("bbl", "agency")
            .agg(F.count("agency").alias("count"))
            .filter(F.col("count") > 0)
        )
        counts = store(counts.join(lots, "bbl", "left_semi"), "agency-counts")
        totals = counts.groupBy("bbl").agg(
            *alias_columns(
                requests=F.sum("count"), top_agency=most_frequent("agency", "count")
            )
        )
        properties = store(
            totals.filter(F.col("requests") >= min_requests), "properties"
        )
        shares = store(
            counts.join(properties, "bbl").withColumn(
                "share", F.expr("count / requests")
            ),
            "mixes",
        )

        ranked_agencies = (
            properties.groupBy("top_agency")
            .count()
            .orderBy(*desc_nulls_last_order("count", "top_agency"))
        )
        segment_by_agency = {
            row.top_agency: segment
            for segment, row in enumerate(ranked_agencies.take(num_segments - 1))
        }
        if not segment_by_agency:
            return properties.withColumn("segment", F.lit(0))
        initial_segment = F.coalesce(
            decode(F.col("top_agency"), segment_by_agency), F.lit(num_segments - 1)
        )
        sizes = F.array(
            *(
                F.count_if(F.col("segment") == segment)
                for segment in range(num_segments)
            )
        )
        assigned, metrics = materialize_with_metrics(
            properties.withColumn("segment", initial_segment), "segments", sizes=sizes
        )
        while True:
            nearest = _assign_nearest_centroid(
                shares.join(assigned.select("bbl", "segment"), "bbl"), metrics["sizes"]
            )
            reassigned, metrics = materialize_with_metrics(
                nearest, "segments", sizes=sizes, moved=F.count_if("moved")
            )
            if metrics["moved"] <= CONVERGENCE_TOLERANCE * sum(metrics["sizes"]):
                return assigned
            assigned = reassigned.drop("moved")

    return materialize_result(requests.sparkSession, run_kmeans, "segments")


def _assign_nearest_centroid(shares: DataFrame, sizes: list[int]) -> DataFrame:
    """Assign each property to its nearest centroid. In |x - m|^2, only |m|^2 - 2 x.m depends on the segment."""
    centroid_cols = {
        segment: F.col(f"mean{segment}") for segment, size in enumerate(sizes) if size
    }

    def fixed_point_sum(terms: Column) -> Column:
        return F.sum((terms / DISTANCE_UNIT).cast("long"))

    def mean_share(segment: int) -> Column:
        return (
            F.sum(F.when(F.col("segment") == segment, F.col("share")).otherwise(0.0))
            / sizes[segment]
        )

    centroids = shares.groupBy("agency").agg(
        *(mean_share(segment).alias(f"mean{segment}") for segment in centroid_cols)
    )
    squared_norms = F.array(
        *(fixed_point_sum(mean * mean) for mean in centroid_cols.values())
    )
    centroids, metrics = materialize_with_metrics(
        centroids, "means", squares=squared_norms, size=estimate_total_bytes(centroids)
    )
    distances = [
        F.struct(
            *alias_columns(
                distance=squared_norm - 2 * fixed_point_sum(F.col("share") * mean),
                number=F.lit(segment),
            )
        )
        for (segment, mean), squared_norm in zip(
            centroid_cols.items(), metrics["squares"], strict=True
        )
    ]
    return (
        Lookup(centroids, ("agency",), metrics["size"])
        .join(shares, "inner", spread_by="bbl")
        .groupBy("bbl", "requests", "top_agency", F.col("segment").alias("earlier"))
        .agg(F.array_min(F.array(*distances))["number"].alias("segment"))
        .selectExpr(
            "bbl", "requests", "top_agency", "segment", "segment != earlier AS moved"
        )
    )
