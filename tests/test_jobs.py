"""Tests for the publishing jobs: outputs, quality gates and recovery from interrupted runs."""

import logging
from datetime import datetime
from pathlib import Path

import pytest

from civicmill.jobs import stages
from civicmill.jobs.full_run import rebuild, refresh
from civicmill.jobs.gold import answer_questions, reconcile_totals, publish_gold
from civicmill.jobs.layout import (
    DATE_QUARANTINE,
    SILVER,
    VERSION_QUARANTINE,
    OutputFolder,
)
from civicmill.jobs.silver import publish_silver
from civicmill.jobs.updates import refresh_profiles, upsert_silver
from civicmill.operators.gates import QualityGateError
from civicmill.plans import properties, silver
from civicmill.plans.gold import GOLD_TABLES, build_lot_aggregates
from civicmill.plans.screening import ScreeningResult
from civicmill.settings import FEED_AS_OF, SNAPSHOT_AS_OF
from civicmill.sources.tables import ParquetTable
from tests.building import (
    LOT_A,
    LOT_B,
    LOT_C,
    lot,
    raw_lots,
    raw_requests,
    raw_versions,
    request,
    make_version,
)
from tests.comparing import collect_sorted_tuples
from tests.stopping import stopped_at

# LOT_A has one repeat problem; LOT_B has a single request in a different year.
SNAPSHOT = [
    *(request(n, datetime(2021, n, 1)) for n in (1, 2, 3)),
    request(4, datetime(2020, 1, 1), bbl=LOT_B),
]


@pytest.fixture
def snapshot(spark):
    return raw_requests(spark, SNAPSHOT)


@pytest.fixture
def lots(spark):
    return raw_lots(spark, map(lot, [LOT_A, LOT_B, LOT_C]))


def list_output_files(output: OutputFolder) -> set[Path]:
    return set(Path(output.path).rglob("*"))


def test_refresh_removes_stale_output(spark, snapshot, lots, output, caplog):
    caplog.set_level(logging.INFO, "civicmill")
    assert len(rebuild(snapshot, lots, output, SNAPSHOT_AS_OF)) == 13
    assert "4 matched and 0 unmatched" in caplog.text
    partitioned_tables = {
        file.parent.name
        for file in list_output_files(output)
        if file.name == "request_year=2020"
    }
    assert partitioned_tables == {
        SILVER,
        "demand_by_area_month",
        "resolution_by_borough_month",
    }

    invalid_updates = raw_versions(
        spark, [make_version(1, 0, request(4, created_date="unknown"))]
    )
    tables = refresh(snapshot, invalid_updates, lots, output, FEED_AS_OF)
    assert not any(
        file.name == "request_year=2020" for file in list_output_files(output)
    )
    assert collect_sorted_tuples(tables[DATE_QUARANTINE], "request_id") == [("4",)]
    assert collect_sorted_tuples(answer_questions(output), "question", "subject") == [
        (1, "01 BRONX"),
        (3, "Pothole"),
    ]
    assert collect_sorted_tuples(
        spark.sql("SELECT bbl, total_requests FROM property_profile")
    ) == [(LOT_A, 3)]


def test_failed_silver_checks_leave_existing_output_unchanged(
    snapshot, lots, output, monkeypatch
):
    publish_silver(snapshot, lots, output, SNAPSHOT_AS_OF)
    files_before = list_output_files(output)
    original_lot_lookup = silver.lot_lookup
    with pytest.raises(QualityGateError, match="absent from the requests: bbl"):
        rebuild(snapshot.drop("bbl"), lots, output, SNAPSHOT_AS_OF)
    with pytest.raises(QualityGateError, match="Silver would be empty"):
        rebuild(snapshot, lots, output, datetime(2000, 1, 1))
    monkeypatch.setattr(
        silver,
        "lot_lookup",
        lambda valid_lots: original_lot_lookup(valid_lots.union(valid_lots)),
    )
    with pytest.raises(QualityGateError, match="enrichment_keeps_rows"):
        rebuild(snapshot, lots, output, SNAPSHOT_AS_OF)
    assert list_output_files(output) == files_before


def test_interrupted_rebuild_can_be_retried(snapshot, lots, output):
    with stopped_at(ParquetTable, "overwrite", after=True):
        rebuild(snapshot, lots, output, SNAPSHOT_AS_OF)
    rebuild(snapshot, lots, output, SNAPSHOT_AS_OF)
    assert set(
        collect_sorted_tuples(
            reconcile_totals(output.table(SILVER), output), "actual", "passed"
        )
    ) == {(4, True)}


def test_publish_gold_requires_silver_and_non_empty_tables(spark, lots, output):
    with pytest.raises(QualityGateError, match="no Silver table"):
        publish_gold(output.table(SILVER), output)
    publish_silver(raw_requests(spark, [request(1)]), lots, output, SNAPSHOT_AS_OF)
    with pytest.raises(QualityGateError, match="empty: property_repeat_problems"):
        publish_gold(output.table(SILVER), output)
    assert not any(output.table(name).exists() for name in GOLD_TABLES)
    allowed_empty = ["property_repeat_problems", "property_repeat_summary"]
    tables = publish_gold(output.table(SILVER), output, may_be_empty=allowed_empty)
    assert [name for name, table in tables.items() if table.isEmpty()] == allowed_empty


def test_validate_split_detects_missing_and_misclassified_rows(spark):
    df = spark.range(4)
    with pytest.raises(
        QualityGateError,
        match="rows_conserved.*accepted_rows_usable.*rejected_rows_unusable",
    ):
        stages.validate_split(
            df, ScreeningResult(df.filter("id < 2"), df.filter("id = 3")), df["id"] > 0
        )


def test_upsert_handles_replayed_and_out_of_order_updates(
    spark, snapshot, lots, output
):
    publish_silver(snapshot, lots, output, SNAPSHOT_AS_OF)
    older = [
        make_version(1, 0, request(4, problem="Old")),
        make_version(2, 0, request(5)),
    ]
    newer = [
        make_version(3, 1, request(4, problem=None)),
        *[make_version(4, 2, request(4, created_date=None))] * 2,
    ]
    for batch in (newer, older + newer):
        merged_df = upsert_silver(raw_versions(spark, batch), lots, output, FEED_AS_OF)
    assert collect_sorted_tuples(
        merged_df, "request_id", "request_year", "complaint_type", "last_update_id"
    ) == [
        *((request_id, 2021, "Pothole", None) for request_id in "123"),
        ("4", 2021, None, 3),
        ("5", 2021, "Pothole", 2),
    ]
    quarantined_df = output.table(VERSION_QUARANTINE).read()
    assert collect_sorted_tuples(quarantined_df, "update_id", "quality_reason") == [
        (4, "missing_created_at")
    ]


def test_profiles_reflect_correction_after_retrying_each_interrupted_step(
    spark, snapshot, lots, output
):
    silver_df = publish_silver(snapshot, lots, output, SNAPSHOT_AS_OF)[SILVER]
    output.table("property_profile").overwrite(
        properties.build_profile_from_aggregates(build_lot_aggregates(silver_df))
    )
    correction = raw_versions(spark, [make_version(1, 0, request(4, bbl=LOT_C))])
    with stopped_at(ParquetTable, "_publish"):
        upsert_silver(correction, lots, output, FEED_AS_OF)
    assert upsert_silver(correction, lots, output, FEED_AS_OF).count() == 4
    with stopped_at(ParquetTable, "merge", after=True):
        refresh_profiles(output, output)
    assert collect_sorted_tuples(
        refresh_profiles(output, output), "bbl", "total_requests"
    ) == [(LOT_A, 3), (LOT_C, 1)]
