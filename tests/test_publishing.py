"""Test time zone conversion, run audit tables, the property directory, and analyses built from published Silver."""

from datetime import UTC, datetime
from pathlib import Path
from zoneinfo import ZoneInfo

import pytest

from civicmill.jobs import analyses
from civicmill.jobs.full_run import rebuild
from civicmill.jobs.layout import (
    LOT_LOOKUP,
    PROPERTY_DIRECTORY,
    QUALITY_EVIDENCE,
    SILVER,
)
from civicmill.jobs.silver import publish_silver
from civicmill.jobs.updates import upsert_silver
from civicmill.operators.gates import QualityGateError
from civicmill.queries import publishing
from civicmill.queries.plain_sql import load_sql
from civicmill.settings import CITY_TIME_ZONE, FEED_AS_OF, SNAPSHOT_AS_OF
from civicmill.sources.schemas import REQUESTS
from tests.building import (
    LOT_A,
    LOT_B,
    lot,
    raw_lots,
    raw_requests,
    raw_versions,
    request,
    make_version,
    write_parquet,
)
from tests.comparing import (
    assert_same_rows,
    collect_records,
    run_sql,
    collect_sorted_tuples,
    written_plans,
)
from tests.test_queries import QUERIES_WITHOUT_SQL

REPEAT_REQUESTS = [request(month, datetime(2021, month, 1)) for month in (1, 2, 3)]


def test_converts_local_times_across_dst_transitions_and_later_upserts(spark, output):
    raw_records = [
        request(1, datetime(2021, 3, 14, 1), hours=3),
        request(2, datetime(2021, 3, 14, 2, 30), hours=0.5),
        request(3, datetime(2021, 11, 7, 1), hours=1),
        request(4, datetime(2021, 12, 31, 23), hours=None),
        request(5, datetime(1899, 12, 31, 23)),
        request(6, datetime(2022, 1, 1, 0, 0, 1)),
    ]
    lots = raw_lots(spark, [lot(LOT_A)])
    publish_silver(
        raw_requests(spark, raw_records),
        lots,
        output,
        datetime(2022, 1, 1),
        zone=CITY_TIME_ZONE,
    )
    silver = upsert_silver(
        raw_versions(spark, [make_version(1, 0, request(7, datetime(2021, 7, 1, 12)))]),
        lots,
        output,
        FEED_AS_OF,
    )
    columns = (
        "request_id",
        "created_at",
        "created_clock",
        "closed_clock",
        "request_month",
        "resolution_hours",
    )
    assert collect_sorted_tuples(silver, *columns, "lifecycle_quality_status") == [
        ("1", datetime(2021, 3, 14, 6), "plain", "plain", 3, 2.0, "ok"),
        (
            "2",
            datetime(2021, 3, 14, 7, 30),
            "skipped",
            "plain",
            3,
            None,
            "closed_before_created",
        ),
        ("3", datetime(2021, 11, 7, 5), "repeated", "plain", 11, 2.0, "ok"),
        ("4", datetime(2022, 1, 1, 4), "plain", None, 12, None, "ok"),
        ("7", datetime(2021, 7, 1, 16), "plain", "plain", 7, 1.0, "ok"),
    ]
    assert set(collect_sorted_tuples(silver, "source_time_zone", "match_detail")) == {
        (CITY_TIME_ZONE, "matched")
    }


def test_localized_creation_times_match_zoneinfo(spark, city_data):
    local_times = {
        row["request_id"]: row["created_at"]
        for row in collect_records(run_sql(load_sql("publish_silver"), city_data))
    }
    rows = collect_records(publishing.localize_request_times(spark, city_data))
    zone = ZoneInfo(CITY_TIME_ZONE)
    assert len(rows) == len(local_times)
    for row in rows:
        local_time = local_times[row["request_id"]]
        fold0_utc, fold1_utc = (
            local_time.replace(tzinfo=zone, fold=fold).astimezone(UTC)
            for fold in (0, 1)
        )
        assert row["created_at"] == fold0_utc.replace(tzinfo=None)
        assert row["created_clock"] == (
            "plain"
            if fold0_utc == fold1_utc
            else "repeated" if fold0_utc < fold1_utc else "skipped"
        )
        assert (row["request_year"], row["request_month"]) == (
            local_time.year,
            local_time.month,
        )


def test_upsert_changes_files_only_in_affected_partitions(spark, output):
    lots = raw_lots(spark, [lot(LOT_A)])
    files_before = set(
        publish_silver(
            raw_requests(spark, REPEAT_REQUESTS), lots, output, SNAPSHOT_AS_OF
        )[SILVER].inputFiles()
    )
    updates = raw_versions(
        spark, [make_version(1, 0, request(4, datetime(2021, 2, 9)))]
    )
    files_after = set(upsert_silver(updates, lots, output, FEED_AS_OF).inputFiles())
    assert {Path(file).parent.name for file in files_before ^ files_after} == {
        "request_month=2"
    }


def test_rebuild_writes_audit_tables_and_directory_and_overwrites_on_rerun(
    spark, output, tmp_path
):
    raw_records = [
        *REPEAT_REQUESTS,
        request(4, bbl=" ", agency="roads"),
        request(None, created_date="soon"),
    ]
    path = write_parquet(
        tmp_path / "raw data" / "requests.parquet", REQUESTS.schema, raw_records
    )
    lots = [
        lot(LOT_A, address=" 1 Main St ", tax_block="007"),
        lot(LOT_B, unitsres="3", numbldgs="x", bldgarea="0", yearbuilt="0"),
    ]
    lots = raw_lots(spark, [*lots, lot(None)]).drop("postcode")
    rebuild(raw_requests(spark, REPEAT_REQUESTS * 2), lots, output, SNAPSHOT_AS_OF)
    with written_plans() as written:
        silver = rebuild(spark.read.parquet(path), lots, output, SNAPSHOT_AS_OF)[SILVER]
    assert (
        sum("requests.parquet" in plan and "unique_key" in plan for _, plan in written)
        == 3
    ), "all for Silver"

    assert collect_sorted_tuples(
        output.table(QUALITY_EVIDENCE).read(), "section", "item", "records"
    ) == [
        ("ledger", "accepted_rows", 3),
        ("ledger", "duplicate_rows", 0),
        ("ledger", "flagged_rows", 1),
        ("ledger", "input_rows", 5),
        ("ledger", "quarantined_rows", 1),
        ("ledger", "usable_rows", 4),
        ("lot_reason", "missing", 1),
        ("match", "matched", 3),
        ("match", "missing_bbl", 1),
        ("request_reason", "invalid_created_at", 1),
        ("request_reason", "missing_bbl", 1),
        ("request_reason", "missing_request_id", 1),
    ]
    source_files = collect_sorted_tuples(
        output.table("source_files").read(), "path", "size_bytes", "as_of"
    )
    assert source_files == [
        (f"file:{path}", Path(path).stat().st_size, SNAPSHOT_AS_OF.replace(tzinfo=None))
    ]
    assert ("request_ids_unique", 4, 4, True) in collect_sorted_tuples(
        output.table("silver_checks").read()
    )
    assert [
        row[1:] for row in collect_sorted_tuples(output.table("silver_schema").read())
    ] == silver.dtypes
    assert ("agency", 1, "roads", "ROADS", 1) in collect_sorted_tuples(
        output.table("cleaning_examples").read()
    )
    assert set(
        collect_sorted_tuples(
            silver,
            "quality_status",
            "quality_reason_codes",
            "match_detail",
            "property_address",
        )
    ) == {
        ("accepted", (), "matched", "1 Main St"),
        ("flagged", ("missing_bbl",), "missing_bbl", None),
    }
    expected_flags = (
        "homes_without_area",
        "invalid_number_of_buildings",
        "no_building_area",
        "no_year_built",
        "residential_exceeds_total",
    )
    columns = (
        "bbl",
        "property_postcode",
        "tax_block",
        "quality_flags",
        "total_requests",
        "repeated_problem_types",
    )
    assert collect_sorted_tuples(output.table(PROPERTY_DIRECTORY).read(), *columns) == [
        (LOT_A, None, "007", (), 3, 1),
        (LOT_B, None, None, expected_flags, 0, 0),
    ]


def test_analyses_from_published_silver_match_reference_sql(spark, city_data, output):
    publishing.publish_silver(spark, city_data, output.path)
    with written_plans() as written:
        inputs = analyses.load_published_inputs(
            output.table(SILVER), output.table(LOT_LOOKUP), SNAPSHOT_AS_OF
        )
        tables = analyses.publish_analyses(inputs, output, list(analyses.ANALYSES))
    assert not any(
        "service_requests" in plan or "tax_lots" in plan for _, plan in written
    )
    for name in tables.keys() - QUERIES_WITHOUT_SQL:
        assert_same_rows(tables[name], run_sql(load_sql(name), city_data))

    first_run_totals = collect_sorted_tuples(analyses.compute_control_totals(tables))
    late_counts = [
        row["closed_late"] for row in collect_records(tables["due_date_compliance"])
    ]
    assert (
        len(first_run_totals) == 11
        and ("due_date_compliance", len(late_counts), sum(late_counts))
        in first_run_totals
    )
    assert (
        collect_sorted_tuples(
            publishing.publish_analyses(spark, city_data, output.path)
        )
        == first_run_totals
    )


def test_empty_silver_fails_but_empty_analysis_succeeds(spark, output):
    def publish(raw_records: list[dict]):
        publish_silver(
            raw_requests(spark, raw_records),
            raw_lots(spark, []),
            output,
            SNAPSHOT_AS_OF,
        )
        inputs = analyses.load_published_inputs(
            output.table(SILVER), output.table(LOT_LOOKUP), SNAPSHOT_AS_OF
        )
        return analyses.compute_control_totals(
            analyses.publish_analyses(inputs, output)
        )

    with pytest.raises(QualityGateError, match="empty"):
        publish([])
    assert ("cluster_property_needs", 0, 0) in collect_sorted_tuples(
        publish([request(1)])
    )
