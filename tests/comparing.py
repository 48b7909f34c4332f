"""Helpers for comparing Spark results with each other and with DuckDB."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


def run_sql(query: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query with each Parquet file in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(query).to_arrow_table()


def collect_records(result: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dictionaries of hashable values, with timestamps as timezone-naive UTC."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return [
        {name: _normalize_value(value) for name, value in row.items()}
        for row in table.to_pylist()
    ]


def collect_sorted_tuples(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in ascending order with nulls first, selecting only ``columns`` if given."""
    rows = [
        tuple(row.values())
        for row in collect_records(result.select(*columns) if columns else result)
    ]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both inputs have the same columns and rows, counting duplicates and ignoring order."""
    assert sorted(actual.schema.names) == sorted(expected.schema.names)
    actual_counts, expected_counts = (
        Counter(tuple(sorted(row.items())) for row in collect_records(table))
        for table in (actual, expected)
    )
    extra = actual_counts - expected_counts
    missing = expected_counts - actual_counts
    assert not extra and not missing, (
        f"{extra.total()} surplus rows, such as {list(extra)[:2]}; "
        f"{missing.total()} missing rows, such as {list(missing)[:2]}"
    )


def physical_plan(result: DataFrame, mode: str = "formatted") -> str:
    """Return the ``explain`` output. Capturing stdout instead would interleave plans from different threads."""
    return result.sparkSession._jvm.PythonSQLUtils.explainString(
        result._jdf.queryExecution(), mode
    )


@contextmanager
def written_plans() -> Iterator[list[tuple[SparkSession, str]]]:
    """Record the session and physical plan of every Parquet write, from any thread, while the context is active."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        plans.append((writer._spark, physical_plan(writer._df)))
        original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", record_and_write)
        yield plans


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    if isinstance(value, float):
        return float(f"{value:.12g}")
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    return value
