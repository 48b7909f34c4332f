"""Cluster rows by group, reusing the same shuffle for a join or an aggregation."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicmill.operators.columns import alias_columns, union_all
from civicmill.operators.joins import Lookup
from civicmill.operators.packing import (
    pack_columns,
    get_packable_fields,
    unpack_columns,
)
from civicmill.session import get_shuffle_partitions
from civicmill.sources.scratch import materialize_with_metrics

# Number of rows that one task can sort in memory, even if they are wide.
ROWS_PER_TASK = 125_000

# Hash buckets per shuffle partition, used to detect skewed groups.
BUCKETS_PER_PARTITION = 64

# Join key hash buckets, used to split a large group across partitions.
KEY_BUCKETS = 256


def cluster_and_join(
    rows: DataFrame, group_col: str, lookup: Lookup, spread_by: str
) -> DataFrame:
    """Left-join wide rows to a lookup with unique keys, clustering each group into as few partitions as it needs.

    A shuffle join followed by a rebalance shuffles the rows twice. Instead, this shuffles them once
    to their final partition and scans their keys to find which packed lookup rows to replicate there.
    ``group_col`` must be low-cardinality and non-null. ``spread_by`` must be unique per row.

    Each partition holds a contiguous range of a group's key buckets, so a lookup row is shuffled about
    once per group regardless of group size, while a hot key's bucket can span multiple partitions.
    """
    keys = list(lookup.keys)
    bucket_cols = [group_col, "_bucket"]
    bucketed = rows.withColumn("_bucket", F.pmod(F.xxhash64(*keys), KEY_BUCKETS))
    counts, metrics = materialize_with_metrics(
        bucketed.groupBy(*bucket_cols).count(), "group-sizes", rows=F.sum("count")
    )
    total_rows = metrics["rows"] or 1
    num_partitions = max(
        ceil(total_rows / ROWS_PER_TASK),
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    offset = F.sum("count").over(Window.orderBy(*bucket_cols)) - F.col("count")
    ranges = F.broadcast(
        counts.select(*bucket_cols, *alias_columns(_start=offset, _rows=F.col("count")))
    )
    position = F.col("_start") + F.pmod(F.xxhash64(spread_by), F.col("_rows"))
    partition_id = F.floor(position / ceil(total_rows / num_partitions)).cast("int")
    assigned = (
        bucketed.join(ranges, bucket_cols, "left")
        .withColumn("_task", partition_id)
        .drop("_bucket", "_start", "_rows")
    )

    attributes = lookup.table.drop(*keys)
    packed_lookup = pack_columns(
        lookup.table, get_packable_fields(attributes), "_attributes"
    )
    values = F.struct(*(name for name in packed_lookup.columns if name not in keys))
    key_partitions = assigned.groupBy(*keys).agg(F.collect_set("_task").alias("_tasks"))
    replicated = packed_lookup.join(key_partitions, keys).select(
        *keys, *alias_columns(_task=F.explode("_tasks"), _found=values)
    )
    lookup_first_window = (
        Window.partitionBy("_task", *keys)
        .orderBy("_is_row")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    joined = (
        union_all(
            [
                assigned.withColumn("_is_row", F.lit(True)),
                replicated.withColumn("_is_row", F.lit(False)),
            ]
        )
        .repartitionById(num_partitions, "_task")
        .withColumn("_found", F.first("_found").over(lookup_first_window))
        .filter("_is_row")
        .select("*", "_found.*")
        .drop("_task", "_is_row", "_found")
    )
    return unpack_columns(
        joined,
        get_packable_fields(attributes),
        "_attributes",
        [*rows.columns, *attributes.columns],
    )


def split_skewed_groups(
    rows: DataFrame, group_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split the rows into ``(unskewed, skewed)``, where each unskewed group fits in a single task.

    Rows are counted per hash bucket to bound the size of the counts table. A bucket is skewed if it
    exceeds one task's share of the rows, so there are fewer skewed buckets than shuffle partitions.
    """
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    bucket = F.pmod(F.xxhash64(*group_cols), BUCKETS_PER_PARTITION * num_partitions)
    counts, metrics = materialize_with_metrics(
        rows.groupBy(bucket.alias("bucket")).count(),
        "buckets",
        rows=F.sum("count"),
        most=F.max("count"),
    )
    skew_threshold = max((metrics["rows"] or 0) / num_partitions, ROWS_PER_TASK)
    if (metrics["most"] or 0) <= skew_threshold:
        return rows, rows.limit(0)
    is_skewed = bucket.isin(
        [
            row["bucket"]
            for row in counts.filter(F.col("count") > skew_threshold).collect()
        ]
    )
    return rows.filter(~is_skewed), rows.filter(is_skewed)


def cluster_and_aggregate(
    rows: DataFrame,
    group_cols: Sequence[str],
    detail_cols: Sequence[str],
    aggregates: Sequence[Column],
) -> DataFrame:
    """Aggregate by ``group_cols`` and ``detail_cols``, partitioned so later per-group steps need no shuffle.

    Skewed groups are pre-aggregated, so each of the ``aggregates`` must be a sum, min or max
    aliased to its input column name. The input is scanned up to three times.
    """

    def aggregate(df: DataFrame) -> DataFrame:
        return df.groupBy(*group_cols, *detail_cols).agg(*aggregates)

    unskewed, skewed = split_skewed_groups(rows, group_cols)
    pre_aggregated = aggregate(skewed)
    return aggregate(
        unskewed.select(*pre_aggregated.columns)
        .unionByName(pre_aggregated)
        .repartition(*group_cols)
    )
