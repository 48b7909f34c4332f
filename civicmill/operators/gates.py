"""Data quality checks that fail a job before it publishes invalid data."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicmill.operators.columns import (
    alias_columns,
    cross_join_summaries,
    union_with_label,
)
from civicmill.session import run_concurrently

MAX_REPORTED_FAILURES = 20

# Maps each check name to count columns: the expected total, followed by the counts that must sum to it.
CountChecks = Mapping[str, Sequence[str]]


class QualityGateError(RuntimeError):
    """Raised when a data quality check fails and the job must abort."""


def require_columns(df: DataFrame, columns: Iterable[str], table_name: str) -> None:
    """Raise ``QualityGateError`` listing any required columns missing from the DataFrame."""
    present = set(df.columns)
    missing = [name for name in columns if name not in present]
    if missing:
        raise QualityGateError(
            f"Required columns are absent from {table_name}: {', '.join(missing)}"
        )


def enforce_checks(checks: DataFrame) -> DataFrame:
    """Return ``checks``, or raise ``QualityGateError`` if ``passed`` is false in any row.

    The error lists up to ``MAX_REPORTED_FAILURES`` failed checks and counts the rest.
    """
    failed_checks = checks.filter(~F.col("passed")).drop("passed")
    failures = [row.asDict() for row in failed_checks.take(MAX_REPORTED_FAILURES + 1)]
    if len(failures) > MAX_REPORTED_FAILURES:
        failures[-1] = {
            "further_failures": failed_checks.count() - MAX_REPORTED_FAILURES
        }
    _raise_on_failures(failures)
    return checks


def compare_counts(summaries: Sequence[DataFrame], checks: CountChecks) -> DataFrame:
    """Return one row per check with ``check_name``, ``expected``, ``actual`` and ``passed``.

    ``summaries`` are single-row DataFrames that together provide the count columns.
    """
    check_structs = [
        F.struct(
            *alias_columns(
                check_name=F.lit(name),
                expected=F.col(expected),
                actual=sum(map(F.col, parts)),
            )
        )
        for name, (expected, *parts) in checks.items()
    ]
    results = cross_join_summaries(*summaries).select(F.inline(F.array(*check_structs)))
    return results.withColumn("passed", F.equal_null("expected", "actual"))


def enforce_counts(
    summaries: Sequence[DataFrame], checks: CountChecks
) -> dict[str, int]:
    """Collect the single-row ``summaries`` and return their counts, raising if any check fails."""
    rows = run_concurrently(
        summaries[0].sparkSession, *(summary.first for summary in summaries)
    )
    counts = {name: count for row in rows for name, count in row.asDict().items()}
    results = [
        {
            "check_name": name,
            "expected": counts[expected],
            "actual": sum(counts[part] for part in parts),
        }
        for name, (expected, *parts) in checks.items()
    ]
    _raise_on_failures(
        [check for check in results if check["expected"] != check["actual"]]
    )
    return counts


def count_where(df: DataFrame, **conditions: Column) -> DataFrame:
    """Return a single row with the number of rows matching each named condition."""
    return df.agg(
        *(F.count_if(condition).alias(name) for name, condition in conditions.items())
    )


def count_rows(df: DataFrame, output_col: str) -> DataFrame:
    """Return a single row with the row count in ``output_col``."""
    return df.agg(F.count("*").alias(output_col))


def count_rows_per_table(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table with ``table_name`` and ``row_count``."""
    return union_with_label(
        "table_name",
        {name: count_rows(table, "row_count") for name, table in tables.items()},
    )


def _raise_on_failures(failures: Sequence[Mapping]) -> None:
    if failures:
        messages = (
            ", ".join(f"{name}={value}" for name, value in failure.items())
            for failure in failures
        )
        raise QualityGateError("Failed checks: " + "; ".join(messages))
