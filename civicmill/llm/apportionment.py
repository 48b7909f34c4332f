"""Apportion a total among sources: capped real-valued targets, then whole seats by the Sainte-Laguë method."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicmill.session import get_shuffle_partitions

# Chunk size for distributing the copies of a single row across tasks.
ROWS_PER_TASK = 1 << 14


def allocate_capped_shares(sources: DataFrame, total: float) -> DataFrame:
    """Add ``target``: a share of the total by ``weight``, limited to ``cap``, with the excess redistributed.

    Sources reach their caps in order of cap / weight. Assuming that any prefix of that order is capped
    gives a lower bound on the others' allocation per unit weight, so the maximum over all prefixes is exact.
    The windows sort only one row per source. If the caps sum to less than the total, all caps are reached.
    """
    asc_window = Window.orderBy(
        F.try_divide("cap", "weight").asc_nulls_last(), "source"
    )
    preceding_caps = F.coalesce(
        F.sum("cap").over(asc_window.rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0),
    )
    desc_window = Window.orderBy(
        F.try_divide("cap", "weight").desc_nulls_first(), F.desc("source")
    )
    remaining_weight = F.sum("weight").over(
        desc_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    candidates = sources.withColumn(
        "per_weight", F.try_divide(total - preceding_caps, remaining_weight)
    )
    per_weight = F.coalesce(F.max("per_weight").over(Window.partitionBy()), F.lit(0))
    return candidates.withColumn(
        "target", F.least("cap", F.col("weight") * per_weight)
    ).drop("per_weight")


def allocate_sainte_lague(sources: DataFrame, num_seats: int) -> DataFrame:
    """Return one row per zero-based ``seat``, with its ``source`` and its index within that source (``turn``).

    A source with a ``claim`` of c seats has the quotients c / (2t + 1) for 0 <= t < ceil(c). Seats go to
    the highest quotients, with ties broken by the lower source. Every prefix of the seats is itself a
    Sainte-Laguë apportionment, so any contiguous range of seats is approximately proportional.
    """
    candidates = replicate_rows(
        sources.select("source", "claim"), F.ceil("claim"), "turn"
    )
    inverse_quotient = (2 * F.col("turn") + 1) / F.col("claim")
    ranked = with_running_total(
        candidates,
        F.lit(1),
        inverse_quotient / 2,
        ["source", "turn"],
        within=[],
        name="seat",
    )
    return ranked.filter(F.col("seat") < num_seats).select("seat", "source", "turn")


def replicate_rows(df: DataFrame, num_copies: Column, name: str) -> DataFrame:
    """Replicate each row, adding a zero-based copy index. The copies of one row are generated across many tasks."""
    with_counts = df.withColumn("copies", num_copies.cast("long")).filter("copies > 0")
    chunk_starts = F.sequence(
        F.lit(0).cast("long"), F.col("copies") - 1, F.lit(ROWS_PER_TASK)
    )
    chunks = with_counts.withColumn(name, F.explode(chunk_starts)).repartition(
        get_shuffle_partitions(df.sparkSession)
    )
    chunk_end = F.least(F.col(name) + ROWS_PER_TASK, "copies") - 1
    return chunks.withColumn(name, F.explode(F.sequence(name, chunk_end))).drop(
        "copies"
    )


def with_running_total(
    df: DataFrame,
    amount: Column,
    position: Column,
    tie_breakers: Sequence[str],
    within: Sequence[str],
    name: str,
) -> DataFrame:
    """Add the exclusive running total of ``amount`` per group, ordered by ``position`` and ``tie_breakers``.

    Positions should be uniform between 0 and about 1, so even the largest group splits into equal range
    buckets without sampling. Each bucket is summed by one task and offset by the preceding buckets' total.
    The DataFrame is scanned twice, and its grouping columns must not be null.
    """
    num_buckets = 4 * get_shuffle_partitions(df.sparkSession)
    bucketed = df.withColumns({"amount": amount.cast("long"), "position": position})
    bucketed = bucketed.withColumn(
        "stretch", F.floor(F.least("position", F.lit(2)) * num_buckets)
    )
    keys = [*within, "stretch"]

    def sum_preceding(window: Window) -> Column:
        return F.sum("amount").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - F.col("amount")

    totals = bucketed.groupBy(*keys).agg(F.sum("amount").alias("amount"))
    offsets = totals.select(
        *keys,
        sum_preceding(Window.partitionBy(*within).orderBy("stretch")).alias("origin")
    )
    summed = bucketed.withColumn(
        name,
        sum_preceding(Window.partitionBy(*keys).orderBy("position", *tie_breakers)),
    ).join(offsets, keys)
    return summed.select(*df.columns, (F.col("origin") + F.col(name)).alias(name))
