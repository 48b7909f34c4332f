"""Detect contiguous high-demand regions, regardless of administrative boundaries."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicmill.functions.numbers import parse_decimal
from civicmill.operators.columns import evaluate_once, alias_columns
from civicmill.operators.components import connected_components
from civicmill.operators.joins import Lookup
from civicmill.sources.scratch import store, materialize_with_metrics

CELLS_PER_DEGREE = 256


def find_hotspot_regions(
    requests_df: DataFrame, cells_per_degree: int = CELLS_PER_DEGREE
) -> DataFrame:
    """Return one row per dense grid cell, with its region and that region's size.

    A cell is dense if its request count is at least the mean over non-empty cells. A region is a connected
    component of dense cells that share an edge or corner, identified by its minimum (row, column) cell.
    """
    cells_df = store(
        _add_strip_ids(_find_dense_cells(requests_df, cells_per_degree)), "dense-cells"
    )
    neighbors_above_df = cells_df.select(
        (F.col("cell_row") + 1).alias("cell_row"),
        F.explode(F.sequence(F.col("cell_col") - 1, F.col("cell_col") + 1)).alias(
            "cell_col"
        ),
        F.col("strip").alias("strip_below"),
    )
    components = connected_components(
        cells_df.join(neighbors_above_df, ["cell_row", "cell_col"]),
        "strip",
        "strip_below",
    )
    labeled_df = (
        components.renamed(node="strip")
        .join(cells_df, spread_by=None)
        .withColumn("region", F.coalesce("root", "strip"))
    )
    region_sizes_df = labeled_df.groupBy("region").agg(
        *alias_columns(region_cells=F.count("*"), region_requests=F.sum("requests"))
    )
    return (
        Lookup.of(region_sizes_df, "region")
        .join(labeled_df, spread_by="strip")
        .select(
            "cell_row",
            "cell_col",
            "requests",
            *alias_columns(
                region_row=F.col("region.cell_row"), region_col=F.col("region.cell_col")
            ),
            "region_cells",
            "region_requests",
        )
    )


def _find_dense_cells(requests_df: DataFrame, cells_per_degree: int) -> DataFrame:
    def to_cell_index(column: str, max_degrees: int) -> Column:
        degrees = F.col(column)
        # The source writes 0 for an unknown coordinate.
        is_valid = (degrees != 0) & (F.abs(degrees) <= max_degrees)
        return evaluate_once(
            F.when(is_valid, F.floor(degrees * cells_per_degree).cast("int"))
        )

    counts_df = (
        requests_df.select(
            *alias_columns(
                north=parse_decimal("latitude"), east=parse_decimal("longitude")
            )
        )
        .select(
            *alias_columns(
                cell_row=to_cell_index("north", 90), cell_col=to_cell_index("east", 180)
            )
        )
        .dropna()
        .groupBy("cell_row", "cell_col")
        .agg(F.count("*").alias("requests"))
    )
    cells_df, metrics = materialize_with_metrics(
        counts_df, "cells", cells=F.count("*"), requests=F.sum("requests")
    )
    mean_rounded_up = (
        -(-metrics["requests"] // metrics["cells"]) if metrics["cells"] else 0
    )
    return cells_df.filter(F.col("requests") >= mean_rounded_up)


def _add_strip_ids(cells_df: DataFrame) -> DataFrame:
    """Label each strip (contiguous cells in a grid row) with its first cell. Using strips as nodes greatly shrinks the graph."""
    row_window = Window.partitionBy("cell_row").orderBy("cell_col")
    is_strip_start = (
        ~F.lag("cell_col").over(row_window).eqNullSafe(F.col("cell_col") - 1)
    )
    return (
        cells_df.withColumn(
            "_start", F.when(is_strip_start, F.struct("cell_row", "cell_col"))
        )
        .withColumn("strip", F.last("_start", ignorenulls=True).over(row_window))
        .drop("_start")
    )
