"""Ranking and top-N operators. Callers must provide a total ordering so that results are deterministic."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicmill.session import get_shuffle_partitions
from civicmill.sources.scratch import store, materialize_with_metrics

# Maximum rows that one task sorts for a window before the input is split into chunks.
MAX_WINDOW_ROWS = 1_000_000


def desc_nulls_last_order(measure: str, *tie_breakers: str) -> list[Column]:
    """Return sort expressions for ``measure`` descending, then ``tie_breakers`` ascending, all with nulls last."""
    return [F.desc_nulls_last(measure), *asc_nulls_last_order(*tie_breakers)]


def asc_nulls_last_order(*names: str) -> list[Column]:
    """Return ascending sort expressions with nulls last."""
    return [F.asc_nulls_last(name) for name in names]


def get_top_n(df: DataFrame, limit: int, order_by: Sequence[Column]) -> DataFrame:
    """Return the top ``limit`` rows with their rank in ``place``. Each partition keeps only its local top N."""
    top_rows = df.orderBy(*order_by).limit(limit)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("place"), "*"
    )


def get_top_n_per_group(
    df: DataFrame, limit: int, order_by: Sequence[Column], within: Sequence[str]
) -> DataFrame:
    """Return the top ``limit`` rows per group with their rank in ``place``.

    For limits up to 1,000, Spark discards the other rows before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*within).orderBy(*order_by))
    return df.select(row_number.alias("place"), "*").filter(F.col("place") <= limit)


def add_row_numbers(
    df: DataFrame,
    order_by: Sequence[Column],
    within: Sequence[str] = (),
    max_rows: int = MAX_WINDOW_ROWS,
) -> DataFrame:
    """Add ``place``, the 1-based row number within each group.

    Inputs of up to ``max_rows`` rows use a plain window. Larger inputs are range-partitioned into
    chunks that are numbered in parallel, each offset by the row count of the preceding chunks.
    """
    materialized, metrics = materialize_with_metrics(df, "to-number", rows=F.count("*"))
    if metrics["rows"] <= max_rows:
        return materialized.select(
            F.row_number()
            .over(Window.partitionBy(*within).orderBy(*order_by))
            .alias("place"),
            "*",
        )

    chunks = assign_range_chunks(materialized, [*within, *order_by]).withColumn(
        "_part", F.struct(*within, "_chunk")
    )
    offset_window = Window.partitionBy(*within).orderBy("_chunk")
    offsets = (
        chunks.groupBy(*within, "_chunk", "_part")
        .agg(F.count("*").alias("_rows"))
        .select(
            "_part",
            (F.sum("_rows").over(offset_window) - F.col("_rows")).alias("_offset"),
        )
    )
    row_number = F.col("_offset") + F.row_number().over(
        Window.partitionBy("_part").orderBy(*order_by)
    )
    return chunks.join(offsets, "_part").select(
        row_number.cast("int").alias("place"), *df.columns
    )


def assign_range_chunks(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition the rows into similarly sized chunks and add the partition ID as ``_chunk``.

    Range boundaries are sampled, so the result is materialized to keep them stable across reads.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    return store(
        df.repartitionByRange(num_partitions, *order_by).withColumn(
            "_chunk", F.spark_partition_id()
        ),
        "chunks",
    )
