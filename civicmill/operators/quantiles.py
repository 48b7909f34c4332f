"""Exact integer quantiles computed from a histogram.

Counting by group and value allows partial aggregation before the shuffle and spreads large groups
across tasks. Only the distinct values are then sorted, and their number is bounded by the value
range rather than the group size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def build_histogram(
    df: DataFrame, keys: Sequence[str], value_col: str, *aggregates: Column
) -> DataFrame:
    """Return one row per group and value, with the given aggregates and three non-null counts.

    ``frequency`` is the value's count, ``up_to_here`` is the cumulative count within the group,
    and ``group_size`` is the group total.
    """
    window = Window.partitionBy(*keys).orderBy(value_col)
    frame_ends = {
        "up_to_here": Window.currentRow,
        "group_size": Window.unboundedFollowing,
    }
    totals = {
        name: F.sum("frequency").over(
            window.rowsBetween(Window.unboundedPreceding, end)
        )
        for name, end in frame_ends.items()
    }
    return (
        df.groupBy(*keys, value_col)
        .agg(F.count(value_col).alias("frequency"), *aggregates)
        .withColumns(totals)
    )


def quantile(value_col: str, percent: int) -> Column:
    """Return an aggregate for the nearest-rank percentile of a group's histogram, without interpolation."""
    return F.min(
        F.when(
            F.col("up_to_here") * 100 >= F.col("group_size") * percent, F.col(value_col)
        )
    )
