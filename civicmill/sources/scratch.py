"""Intermediate results, written as Parquet to the shared folder named by ``spark.checkpoint.dir``.

A written table cuts lineage, outlives any executor and lets later steps read only the columns
they need.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from civicmill.session import is_local
from civicmill.sources.encodings import fast_write_options
from civicmill.sources.files import ManagedFolder

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. Falls back to a temp folder only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="civicmill-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path that is cleaned up with the enclosing ``scratch_scope``, or else on application exit."""
    return f"{_get_current_folder(spark)}/{label}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate results written within the block on exit."""
    folder = ManagedFolder(spark, _get_current_folder(spark), "scope")
    token = _scope_folder.set(folder.path)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.remove()


def store(frame: DataFrame, label: str, apart_by: str | None = None) -> DataFrame:
    """Eagerly materialize the DataFrame as Parquet and read it back.

    ``apart_by`` is a low-cardinality column to partition by, so that filters on it can prune partitions.
    """
    return _read_back(frame, _write(frame, label, apart_by))


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize the result of ``compute`` and delete any intermediate results it wrote."""
    path = scratch_path(spark, label)
    with scratch_scope(spark):
        result = compute()
        result.write.options(**fast_write_options()).parquet(path)
    return _read_back(result, path)


def materialize_with_metrics(
    frame: DataFrame, label: str, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize the DataFrame like ``store``, computing aggregate metrics in the same pass."""
    path, metrics = write_with_metrics(frame, label, **aggregates)
    return _read_back(frame, path), metrics


def write_with_metrics(
    frame: DataFrame, label: str, **aggregates: Column
) -> tuple[str, dict[str, Any]]:
    """Like ``materialize_with_metrics``, but return the output path so that another session can read it."""
    observation = Observation()
    observed_df = frame.observe(
        observation, *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    return _write(observed_df, label), observation.get


def _write(frame: DataFrame, label: str, apart_by: str | None = None) -> str:
    path = scratch_path(frame.sparkSession, label)
    frame.write.options(**fast_write_options()).parquet(path, partitionBy=apart_by)
    return path


def _read_back(frame: DataFrame, path: str) -> DataFrame:
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def _get_current_folder(spark: SparkSession) -> str:
    return _scope_folder.get() or _get_application_folder(
        spark, get_shared_folder(spark)
    )


@cache
def _get_application_folder(spark: SparkSession, parent: str) -> str:
    folder = ManagedFolder(spark, parent, "civicmill")
    folder.remove_on_exit()
    return folder.path
