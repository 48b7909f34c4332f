"""Helpers for adding and aliasing columns and combining DataFrames."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each expression to its keyword name, for use in ``select`` or ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def preserve_raw_columns(df: DataFrame, source_to_raw: Mapping[str, str]) -> DataFrame:
    """Copy source columns to their raw names. Existing copies are kept, so cleaning is idempotent."""
    existing = set(df.columns)
    return df.withColumns(
        {
            raw: F.col(source)
            for source, raw in source_to_raw.items()
            if raw not in existing
        }
    )


def add_missing_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Add any missing columns in ``names`` as null string columns."""
    existing = set(df.columns)
    missing = {
        name: F.lit(None).cast("string") for name in names if name not in existing
    }
    return df.withColumns(missing) if missing else df


def derive_columns(df: DataFrame, steps: Iterable[Mapping[str, Column]]) -> DataFrame:
    """Add columns in steps; each step may reference columns from earlier steps."""
    for step in steps:
        df = df.withColumns(step)
    return df


def evaluate_once(column: Column) -> Column:
    """Wrap an expression so it is evaluated once per row, however often downstream filters reference it.

    Catalyst pushes a filter below a projection by inlining the column's expression at every
    reference, which repeats expensive work such as parsing. A generator blocks this pushdown.
    """
    return F.explode(F.array(column))


def add_codegen_barrier(df: DataFrame) -> DataFrame:
    """Make upstream and downstream operators compile into separate JVM methods, leaving rows unchanged.

    Whole-stage codegen fuses a chain of projections into one method, and the JVM won't JIT-compile a
    method over 8000 bytes, so it runs much slower. A generator starts a new method.
    """
    return df.withColumn("_split", evaluate_once(F.lit(0))).drop("_split")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_label(label_col: str, dfs: Mapping[str | int, DataFrame]) -> DataFrame:
    """Union the DataFrames, prepending a ``label_col`` column that identifies each row's source."""
    return union_all(
        df.select(F.lit(label).alias(label_col), "*") for label, df in dfs.items()
    )


def cross_join_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine single-row DataFrames with disjoint columns into one row."""
    combined_df = union_all(summaries)
    return combined_df.agg(*(F.max(name).alias(name) for name in combined_df.columns))
