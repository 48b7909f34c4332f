"""Tests for published table storage and materialized intermediate results."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from civicmill.operators.gates import QualityGateError
from civicmill.session import temporary_settings
from civicmill.sources import change_log
from civicmill.sources.change_log import ChangeLog
from civicmill.sources.scratch import (
    scratch_scope,
    get_shared_folder,
    store,
    materialize_with_metrics,
)
from civicmill.sources.tables import ParquetTable
from tests.building import make_dataframe
from tests.comparing import collect_sorted_tuples
from tests.stopping import stopped_at

SCHEMA = "key string, value int, year int"
EXISTING_ROWS = [(None, 0, 2020), ("a", 1, 2020), ("b", 2, 2021), ("c", 3, 2022)]


def list_data_files(path: str) -> set[Path]:
    return set(Path(path).rglob("*.parquet"))


@pytest.fixture(params=[("year",), ()], ids=["partitioned", "flat"])
def table(request, spark, tmp_path) -> ParquetTable:
    parquet_table = ParquetTable(spark, str(tmp_path / "table"), request.param)
    parquet_table.overwrite(make_dataframe(spark, SCHEMA, EXISTING_ROWS))
    return parquet_table


def test_overwrite_removes_existing_partitions_even_in_dynamic_mode(spark, table):
    with temporary_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        table.overwrite(make_dataframe(spark, SCHEMA, [("z", 9, 2030)]))
    assert collect_sorted_tuples(table.read()) == [("z", 9, 2030)]


def test_empty_table_preserves_schema_and_supports_merge(spark, table):
    table.overwrite(make_dataframe(spark, SCHEMA, []))
    assert table.read().dtypes == [("key", "string"), ("value", "int"), ("year", "int")]
    table.merge(make_dataframe(spark, SCHEMA, EXISTING_ROWS), ["key"])
    assert collect_sorted_tuples(table.read()) == EXISTING_ROWS


def test_merge_upserts_rows_idempotently_across_partitions(spark, table):
    changes_df = make_dataframe(
        spark, SCHEMA, [(None, 7, 2020), ("b", 8, 2023), ("d", 9, 2020)]
    )
    for _ in range(2):
        table.merge(changes_df, ["key"])
        assert collect_sorted_tuples(table.read()) == [
            (None, 7, 2020),
            ("a", 1, 2020),
            ("b", 8, 2023),
            ("c", 3, 2022),
            ("d", 9, 2020),
        ]


def test_merge_supports_deletes(spark, table):
    table.merge(
        make_dataframe(spark, SCHEMA, []),
        ["key"],
        replacing=make_dataframe(spark, "key string", [("a",), ("c",)]),
    )
    assert collect_sorted_tuples(table.read(), "key") == [(None,), ("b",)]


def test_merge_rewrites_only_affected_partitions(spark, tmp_path):
    table = ParquetTable(spark, str(tmp_path / "table"), ("year",))
    table.overwrite(make_dataframe(spark, SCHEMA, EXISTING_ROWS))
    files_before = list_data_files(table.path)
    table.merge(make_dataframe(spark, SCHEMA, [("b", 8, 2021)]), ["key"])
    assert {
        file.parent.name for file in files_before ^ list_data_files(table.path)
    } == {"year=2021"}


def test_failed_quality_check_leaves_table_unchanged(spark, table):
    def fail_check(_):
        raise QualityGateError("refused")

    with pytest.raises(QualityGateError):
        table.merge(
            make_dataframe(spark, SCHEMA, [("b", 8, 2021)]), ["key"], check=fail_check
        )
    assert collect_sorted_tuples(table.read()) == EXISTING_ROWS


def test_interrupted_merge_fails_reads_and_is_recoverable_by_any_writer(spark, table):
    with stopped_at(ParquetTable, "_publish"):
        table.merge(make_dataframe(spark, SCHEMA, [("b", 8, 2023)]), ["key"])
    table_without_partition_spec = ParquetTable(spark, table.path)
    files_before = list_data_files(table.path)
    with pytest.raises(QualityGateError, match="has not ended"):
        table_without_partition_spec.read()
    assert list_data_files(table.path) == files_before
    table_without_partition_spec.finish_stopped_merge()
    assert collect_sorted_tuples(table.read()) == [
        (None, 0, 2020),
        ("a", 1, 2020),
        ("b", 8, 2023),
        ("c", 3, 2022),
    ]


def test_small_change_log_upsert_writes_only_batch_rows(spark, tmp_path):
    log = ChangeLog(spark, str(tmp_path / "log"), ("id",))
    log.upsert(spark.range(5000).withColumn("value", F.lit("old")), 0)
    files_before = list_data_files(log.path)
    log.upsert(spark.range(4999, 5001).withColumn("value", F.lit("new")), 1)
    assert files_before < list_data_files(log.path)
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in list_data_files(log.path) - files_before
        )
        == 2
    )
    assert collect_sorted_tuples(log.read().groupBy("value").count()) == [
        ("new", 2),
        ("old", 4999),
    ]


def test_change_log_preserves_latest_rows_after_interrupted_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(change_log, "BATCHES_PER_GENERATION", 2)
    log = ChangeLog(spark, str(tmp_path / "log"), ("key",), order=("year",))
    log.upsert(make_dataframe(spark, SCHEMA, EXISTING_ROWS), 0)
    log.upsert(make_dataframe(spark, SCHEMA, [(None, 7, 2020), ("b", 8, 2019)]), 1)
    expected = [(None, 7, 2020), ("a", 1, 2020), ("b", 2, 2021), ("c", 3, 2022)]
    Path(log.path, "generation=1/batch_id=-1").mkdir(parents=True)
    assert collect_sorted_tuples(log.read()) == expected
    for _ in range(2):
        log.upsert(make_dataframe(spark, SCHEMA, [("d", 9, 2020), ("c", 0, 2021)]), 2)
    assert collect_sorted_tuples(log.read()) == [*expected, ("d", 9, 2020)]
    assert all("generation=1" in file for file in log.read().inputFiles())


def test_overwrite_discards_interrupted_merge(spark, table):
    with stopped_at(ParquetTable, "_publish"):
        table.merge(make_dataframe(spark, SCHEMA, [("b", 8, 2023)]), ["key"])
    table.overwrite(make_dataframe(spark, SCHEMA, EXISTING_ROWS))
    assert collect_sorted_tuples(table.read()) == EXISTING_ROWS


def test_intermediate_results_remain_in_shared_folder_until_scope_exit(spark):
    outer_scope_df = store(spark.range(3), "lasting")
    with scratch_scope(spark):
        inner_scope_file = Path(
            urlparse(store(spark.range(3), "passing").inputFiles()[0]).path
        )
        assert inner_scope_file.exists()
        assert inner_scope_file.is_relative_to(urlparse(get_shared_folder(spark)).path)
    assert not inner_scope_file.exists()
    assert outer_scope_df.count() == 3


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        get_shared_folder(
            SimpleNamespace(
                sparkContext=context, conf={"spark.checkpoint.dir": "/shared"}
            )
        )
        == "/shared"
    )
    with pytest.raises(RuntimeError, match="Set spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_materialize_reports_metrics_for_empty_result(spark):
    empty_df = (
        spark.range(9)
        .groupBy("id")
        .count()
        .filter("count > 1")
        .join(spark.range(9), "id")
    )
    materialized_df, metrics = materialize_with_metrics(
        empty_df, "nothing", rows=F.count("*")
    )
    assert materialized_df.isEmpty()
    assert metrics == {"rows": 0}
