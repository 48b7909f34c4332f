"""Heavy-hitter detection: find values that account for a large fraction of a table's rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicmill.sources.scratch import materialize_with_metrics

BUCKETS_PER_HEAVY_HITTER = 16


def find_heavy_hitters(df: DataFrame, column: str, one_in: int) -> DataFrame:
    """Return each value that occurs in at least ``1 / one_in`` of the rows, with its exact ``count``.

    Counting every value would shuffle nearly the whole column, so the first pass counts a fixed number
    of hash buckets instead. A heavy hitter must fall in a heavy bucket, and there are at most ``one_in``
    of those, so the second pass counts only the values in them (Fang et al., "Computing Iceberg
    Queries Efficiently", 1998).
    """
    bucketed_df = df.select(
        column,
        F.pmod(F.xxhash64(column), one_in * BUCKETS_PER_HEAVY_HITTER).alias("_bucket"),
    )
    bucket_counts, metrics = materialize_with_metrics(
        bucketed_df.groupBy("_bucket").count(), "buckets", rows=F.sum("count")
    )
    is_heavy = F.col("count") * one_in >= (metrics["rows"] or 0)
    candidates_df = bucketed_df.join(
        F.broadcast(bucket_counts.filter(is_heavy)), "_bucket", "left_semi"
    )
    return candidates_df.groupBy(column).count().filter(is_heavy)
