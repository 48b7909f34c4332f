"""Collapse consecutive observations of the same value into validity intervals (gaps and islands)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicmill.operators.columns import alias_columns
from civicmill.operators.ranking import assign_range_chunks
from civicmill.sources.scratch import store

# Maximum rows per key before the input is split into chunks.
MAX_KEY_ROWS = 10_000


def collapse_runs(
    df: DataFrame,
    key: str,
    value_col: str,
    time_col: str,
    tie_breaker: str,
    max_key_rows: int = MAX_KEY_ROWS,
) -> DataFrame:
    """Return one row per run of consecutive equal values for each key, using null-safe equality.

    The output has the key, ``step_no``, the value, ``valid_from``, ``valid_to`` (null for the last
    run) and ``versions`` (the run's row count). The key, time and tie-breaker must not be null. If any
    key exceeds ``max_key_rows``, runs are computed per range chunk and merged across chunk boundaries.
    """
    order_by = [time_col, tie_breaker]
    if df.groupBy(key).count().filter(F.col("count") > max_key_rows).isEmpty():
        return _collapse_runs_per_group(df, [key], value_col, order_by)
    chunks = assign_range_chunks(df, [key, *order_by])
    return _merge_boundary_runs(
        store(
            _collapse_runs_per_group(chunks, [key, "_chunk"], value_col, order_by),
            "runs",
        ),
        key,
        value_col,
    )


def _collapse_runs_per_group(
    df: DataFrame, group_cols: Sequence[str], value_col: str, order_by: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(*group_cols).orderBy(*order_by)
    position = F.col("_position")
    numbered = df.withColumns(
        {
            "_position": F.row_number().over(window),
            "_previous": F.lag(value_col).over(window),
            "_end": F.count("*").over(Window.partitionBy(*group_cols)) + 1,
        }
    )
    run_starts = numbered.filter(
        (position == 1) | ~F.equal_null(value_col, "_previous")
    )
    return run_starts.select(
        *group_cols,
        F.row_number().over(window).alias("step_no"),
        value_col,
        *alias_columns(
            valid_from=F.col(order_by[0]),
            valid_to=F.lead(order_by[0]).over(window),
            versions=F.coalesce(F.lead(position).over(window), "_end") - position,
        ),
    )


def _merge_boundary_runs(chunk_runs: DataFrame, key: str, value_col: str) -> DataFrame:
    """Merge runs that span chunk boundaries.

    Only a chunk's first and last runs can extend into an adjacent chunk, so only those are
    shuffled to a single task per key.
    """
    step = F.col("step_no")
    is_boundary = (step == 1) | F.isnull("valid_to")
    key_window = Window.partitionBy(key).orderBy("_chunk", "step_no")
    is_continuation = F.lag(step).over(key_window).isNotNull() & F.equal_null(
        value_col, F.lag(value_col).over(key_window)
    )
    boundary_runs = (
        chunk_runs.filter(is_boundary)
        .withColumn(
            "_new_steps",
            F.when(step > 1, step - 1).when(is_continuation, 0).otherwise(1),
        )
        .withColumn("_step", F.sum("_new_steps").over(key_window).cast("int"))
        .withColumn(
            "valid_to", F.coalesce("valid_to", F.lead("valid_from").over(key_window))
        )
    )
    merged_runs = boundary_runs.groupBy(
        key, F.col("_step").alias("step_no"), value_col
    ).agg(
        *alias_columns(
            valid_from=F.min("valid_from"),
            valid_to=F.max_by("valid_to", "_chunk"),
            versions=F.sum("versions"),
        )
    )
    first_steps = boundary_runs.filter(step == 1).select(key, "_chunk", "_step")
    interior_runs = (
        chunk_runs.filter(~is_boundary)
        .join(first_steps, [key, "_chunk"])
        .withColumn("step_no", F.col("_step") + step - 1)
    )
    return merged_runs.unionByName(interior_runs.select(*merged_runs.columns))
