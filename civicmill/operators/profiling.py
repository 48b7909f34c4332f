"""Column profiling that scans each column only once."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicmill.operators.columns import alias_columns, union_all

Measure = Callable[[str], Column]

COLUMNS_PER_SCAN = 12


def profile_columns(
    df: DataFrame, columns: Sequence[str], **measures: Measure
) -> DataFrame:
    """Return one row per column with its ``column_name`` and the value of each measure.

    A measure builds an aggregate expression from a column name. Spark skips codegen for very wide
    aggregates, so columns are profiled in batches, each of which scans only its own columns.
    """

    def build_profile(column: str) -> Column:
        aggregates = {name: measure(column) for name, measure in measures.items()}
        return F.struct(*alias_columns(column_name=F.lit(column), **aggregates))

    batches = (
        columns[start : start + COLUMNS_PER_SCAN]
        for start in range(0, len(columns), COLUMNS_PER_SCAN)
    )
    return union_all(
        df.agg(F.array(*map(build_profile, batch)).alias("_rows")) for batch in batches
    ).select(F.inline("_rows"))


def count_values(
    df: DataFrame, expressions: Mapping[str, Column], label_col: str, value_col: str
) -> DataFrame:
    """Count ``records`` for each value of each named string expression, including null.

    ``label_col`` holds the expression's name and ``value_col`` holds its value.
    """
    wide = df.select(*(column.alias(name) for name, column in expressions.items()))
    return (
        wide.unpivot([], list(expressions), label_col, value_col)
        .groupBy(label_col, value_col)
        .agg(F.count("*").alias("records"))
    )


def count_by(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Count ``records`` grouped by the given keys."""
    return df.groupBy(*keys).agg(F.count("*").alias("records"))
