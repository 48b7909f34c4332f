"""Test that publishing minimizes shuffles of wide rows and gives the same results with or without broadcast joins."""

import re
from dataclasses import replace
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from civicmill.jobs.directory import publish_directory
from civicmill.jobs.gold import publish_gold
from civicmill.jobs.layout import ID_QUARANTINE, LOT_LOOKUP, SILVER
from civicmill.jobs.silver import publish_silver
from civicmill.jobs.updates import refresh_profiles, upsert_silver
from civicmill.operators import gathering
from civicmill.operators.duplicates import split_duplicate_candidates
from civicmill.operators.gates import QualityGateError, enforce_counts
from civicmill.operators.joins import BROADCAST_LIMIT_SETTING
from civicmill.operators.packing import NULL_MARK, SEPARATOR, with_packed_text
from civicmill.plans.gold import build_lot_profiles, build_lot_aggregates
from civicmill.plans.incidents import link_reports
from civicmill.plans.properties import (
    find_repeat_problems,
    build_profile_from_aggregates,
    find_repeat_problems_from_aggregates,
)
from civicmill.plans.resolution import compute_recurrence_after_closing
from civicmill.plans.silver import PUBLISHING_CHECKS, build_silver, is_matched
from civicmill.plans.versions import apply_to_snapshot
from civicmill.queries import publishing
from civicmill.session import temporary_settings
from civicmill.settings import CITY_TIME_ZONE, FEED_AS_OF, SNAPSHOT_AS_OF
from civicmill.sources.schemas import LOTS, REQUESTS
from civicmill.sources.scratch import store
from civicmill.sources.tables import ParquetTable
from tests.building import (
    LOT_A,
    LOT_B,
    LOT_C,
    make_dataframe,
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
    physical_plan,
    collect_sorted_tuples,
    written_plans,
)

LOT_KEYS = [LOT_A, LOT_A, LOT_B, LOT_C, None]
REQUEST_RECORDS = [
    request(n, datetime(2021, 1, 1) + timedelta(hours=9 * n), bbl=LOT_KEYS[n % 5])
    for n in range(1, 201)
]
LOT_RECORDS = [lot(LOT_A), lot(LOT_B)]
LOW_BROADCAST_LIMIT_SETTINGS = {BROADCAST_LIMIT_SETTING: "500"}


def count_column_shuffles(column: str, *plans: str) -> int:
    """Count the shuffle exchanges in the physical plans whose input includes the column."""
    exchange_inputs = (
        match
        for plan in plans
        for match in re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    )
    return sum(column in re.findall(r"(\w+)#", columns) for columns in exchange_inputs)


@pytest.fixture
def lots(spark):
    return raw_lots(spark, LOT_RECORDS)


@pytest.fixture
def silver(spark, lots, output):
    return publish_silver(
        raw_requests(spark, REQUEST_RECORDS), lots, output, SNAPSHOT_AS_OF
    )[SILVER]


def test_packed_strings_round_trip_byte_for_byte(spark):
    # Synthetic edge cases: strings containing the separator or null marker, and invalid UTF-8 bytes.
    values = [
        None,
        b"",
        b" ",
        "café".encode(),
        SEPARATOR.encode(),
        NULL_MARK.encode(),
        b"a\xff",
        b"\xc3",
        b"\xa9",
    ]
    binary_df = make_dataframe(
        spark, "a binary, n int, b binary", [(a, 1, b) for a in values for b in values]
    )
    string_df = binary_df.selectExpr("string(a) AS `a.1`", "n", "string(b) AS b")
    shuffled_df = with_packed_text(
        string_df, lambda packed_df: packed_df.repartition(2), needed=[]
    )
    assert (
        shuffled_df.dtypes == string_df.dtypes
        and count_column_shuffles("b", physical_plan(shuffled_df)) == 0
    )
    assert_same_rows(
        shuffled_df.selectExpr("binary(`a.1`) AS a", "n", "binary(b) AS b"), binary_df
    )


def test_silver_shuffles_requests_once_when_lots_exceed_broadcast_limit(
    spark, lots, silver
):
    with temporary_settings(spark, LOW_BROADCAST_LIMIT_SETTINGS):
        silver_build = build_silver(
            raw_requests(spark, REQUEST_RECORDS), lots, SNAPSHOT_AS_OF
        )
        assert not silver_build.lookup.is_small()
        assert (
            count_column_shuffles("created_date", physical_plan(silver_build.requests))
            == 1
        )
        assert silver_build.requests.dtypes == silver.dtypes
        assert_same_rows(silver_build.requests, silver)


def test_profiles_shuffle_once_and_refresh_matches_full_rebuild(
    spark, either_join, lots, silver, output
):
    assert count_column_shuffles("bbl", physical_plan(build_lot_profiles(silver))) == 1
    output.table("property_profile").overwrite(build_lot_profiles(silver))
    merged = upsert_silver(
        raw_versions(spark, [make_version(1, 0, request(4, bbl=LOT_B))]),
        lots,
        output,
        FEED_AS_OF,
    )
    refreshed = refresh_profiles(output, output)
    assert collect_sorted_tuples(refreshed, "bbl", "total_requests") == [
        (LOT_A, 80),
        (LOT_B, 41),
    ]
    assert_same_rows(
        refreshed, build_profile_from_aggregates(build_lot_aggregates(merged))
    )


def test_only_skewed_groups_use_two_stage_aggregation(spark, monkeypatch):
    monkeypatch.setattr(gathering, "ROWS_PER_TASK", 10)
    df = spark.range(1000).selectExpr(
        "if(id < 600, null, id) AS key", "id % 3 AS detail", "id AS total"
    )
    non_skewed_df, skewed_df = gathering.split_skewed_groups(df, ["key"])
    assert (
        skewed_df.filter("key IS NULL").count() == 600 and non_skewed_df.count() > 390
    )
    total_expr = F.sum("total").alias("total")
    aggregated_df = gathering.cluster_and_aggregate(
        df, ["key"], ["detail"], [total_expr]
    )
    assert_same_rows(aggregated_df, df.groupBy("key", "detail").agg(total_expr))


def test_merge_avoids_shuffling_large_files_and_compacts_small_files(spark, tmp_path):
    def make_batch(step: int, version: int):
        keys = spark.range(0, 70_000, step, numPartitions=1)
        return keys.selectExpr(
            "id", "md5(string(id)) AS text", f"{version} AS edition", "2021 AS year"
        )

    table = ParquetTable(spark, str(tmp_path / "a table"), ("year",))
    table.overwrite(make_batch(1, 0))
    with temporary_settings(spark, {BROADCAST_LIMIT_SETTING: "20000"}):
        for version, step in enumerate((217, 31, 341), 1):
            table.merge(make_batch(step, version), ["id"])
    expected_version = F.expr(
        "CASE WHEN id % 341 = 0 THEN 3 WHEN id % 31 = 0 THEN 2 ELSE 0 END"
    )
    assert_same_rows(
        table.read(), make_batch(1, 0).withColumn("edition", expected_version)
    )
    versions_per_file = (
        table.read()
        .groupBy("_metadata.file_path")
        .agg(F.sort_array(F.collect_set("edition")).alias("held"))
    )
    assert collect_sorted_tuples(versions_per_file, "held") == [((0,),), ((2, 3),)]


def test_incidents_and_recurrence_shuffle_events_once_unless_locations_are_skewed(
    lots, silver, monkeypatch
):
    with written_plans() as written:
        incidents = link_reports(silver)
    recurrence = compute_recurrence_after_closing(silver, lots)
    assert count_column_shuffles("place", *(plan for _, plan in written)) == 1
    assert count_column_shuffles("period", physical_plan(recurrence)) == 1
    assert collect_sorted_tuples(incidents.groupBy("incident_reports").count()) == [
        (1, 122),
        (2, 78),
    ]

    monkeypatch.setattr(gathering, "ROWS_PER_TASK", 60)
    assert_same_rows(link_reports(silver), incidents)
    skewed_recurrence = compute_recurrence_after_closing(silver, lots)
    assert count_column_shuffles("period", physical_plan(skewed_recurrence)) == 2
    assert_same_rows(skewed_recurrence, recurrence)


@pytest.mark.parametrize("limit", ["5000", "-1"], ids=["bitmap", "no broadcast"])
def test_applying_large_update_batch_does_not_shuffle_snapshot(spark, limit):
    snapshot = [request(key) for key in (None, 1, 1, 500, *range(2, 2000))]
    updates = [request(key, problem="Flood") for key in range(1, 100)]
    versions = raw_versions(
        spark, [make_version(i, 0, record) for i, record in enumerate(updates)]
    )
    with temporary_settings(
        spark,
        {BROADCAST_LIMIT_SETTING: limit, "spark.sql.autoBroadcastJoinThreshold": "0"},
    ):
        updated_snapshot = apply_to_snapshot(raw_requests(spark, snapshot), versions)
        assert (
            count_column_shuffles("created_date", physical_plan(updated_snapshot)) == 0
        )
        assert updated_snapshot.columns == list(REQUESTS.columns)
        assert_same_rows(
            updated_snapshot,
            raw_requests(
                spark, [*updates, *map(request, (None, 500, *range(100, 2000)))]
            ),
        )


def test_gold_profiles_shuffle_lot_aggregates_once(silver):
    assert (
        count_column_shuffles(
            "bbl",
            physical_plan(
                build_profile_from_aggregates(
                    store(build_lot_aggregates(silver), "tallies")
                )
            ),
        )
        == 1
    )


@pytest.fixture
def with_many_lots(spark, tmp_path):
    """Return a publishing query runner that forces a non-broadcast lot join and asserts requests are shuffled once."""
    write_parquet(
        tmp_path / "service_requests.parquet", REQUESTS.schema, REQUEST_RECORDS
    )
    write_parquet(tmp_path / "tax_lots.parquet", LOTS.schema, LOT_RECORDS)

    def run_query(query):
        with temporary_settings(
            spark, LOW_BROADCAST_LIMIT_SETTINGS
        ), written_plans() as written:
            result = query(spark, str(tmp_path))
        assert (
            count_column_shuffles(
                "created_date",
                *(plan for _, plan in written if "AS match_detail" in plan),
            )
            == 1
        )
        return result

    return run_query


def test_directory_shuffles_requests_once_when_lots_exceed_broadcast_limit(
    with_many_lots,
):
    directory = with_many_lots(publishing.publish_property_directory)
    assert collect_sorted_tuples(directory, "bbl", "total_requests") == [
        (LOT_A, 80),
        (LOT_B, 40),
    ]


def test_answer_five_questions_shuffles_requests_once_when_lots_exceed_broadcast_limit(
    with_many_lots,
):
    answers = collect_sorted_tuples(
        with_many_lots(publishing.answer_five_questions),
        "question",
        "subject",
        "measure",
    )
    assert {(1, "01 BRONX", 200), (3, "Pothole", 2)} <= set(answers)


def test_check_gold_totals_shuffles_requests_once_when_lots_exceed_broadcast_limit(
    with_many_lots,
):
    assert set(
        collect_sorted_tuples(
            with_many_lots(publishing.check_gold_totals), "actual", "passed"
        )
    ) == {(200, True), (120, True)}


def test_skewed_lot_month_is_balanced_across_silver_write_tasks(
    spark, lots, monkeypatch
):
    monkeypatch.setattr(gathering, "ROWS_PER_TASK", 100)
    with temporary_settings(spark, LOW_BROADCAST_LIMIT_SETTINGS):
        silver = build_silver(
            raw_requests(spark, map(request, range(1000))), lots, SNAPSHOT_AS_OF
        ).requests
        partition_counts = collect_sorted_tuples(
            silver.groupBy(F.spark_partition_id(), "lot_lotarea").count(),
            "lot_lotarea",
            "count",
        )
    assert sum(row_count for _, row_count in partition_counts) == 1000
    assert all(area == 2000 and row_count < 150 for area, row_count in partition_counts)


def test_duplicate_candidate_filter_stays_selective_when_ids_exceed_broadcast_limit(
    spark, lots, output
):
    requests = raw_requests(spark, map(request, [None, *range(2000), *range(100)]))
    with temporary_settings(spark, {BROADCAST_LIMIT_SETTING: "5000"}):
        split = split_duplicate_candidates(requests, "unique_key")
        assert (
            201 <= split.doubtful.count() < 300
            and split.clear.count() == split.clear_rows
        )
        tables = publish_silver(requests, lots, output, SNAPSHOT_AS_OF)
    assert (tables[SILVER].count(), tables[ID_QUARANTINE].count()) == (2000, 101)


def test_localize_request_times_shuffles_requests_once_when_lots_exceed_broadcast_limit(
    with_many_lots,
):
    timestamps = collect_sorted_tuples(
        with_many_lots(publishing.localize_request_times), "created_at"
    )
    assert len(timestamps) == 200 and timestamps[0] == (datetime(2021, 1, 1, 14),)


def test_shuffle_join_packs_lot_columns_and_matches_broadcast_join(spark):
    # Synthetic edge cases: an address containing the separator and null marker, and huge, negative or null numbers.
    lot_with_markers = lot(
        LOT_A, address=f"1{SEPARATOR}MAIN{NULL_MARK}", lotarea="123456789012345679"
    )
    lots = raw_lots(
        spark,
        [lot_with_markers, lot(LOT_B, unitsres="-3", tax_lot="007", bldgarea=None)],
    )
    requests = raw_requests(spark, REQUEST_RECORDS)
    broadcast_result = build_silver(requests, lots, SNAPSHOT_AS_OF).requests
    with temporary_settings(
        spark,
        LOW_BROADCAST_LIMIT_SETTINGS | {"spark.sql.autoBroadcastJoinThreshold": "0"},
    ):
        shuffle_result = build_silver(requests, lots, SNAPSHOT_AS_OF).requests
        assert count_column_shuffles("lot_lotarea", physical_plan(shuffle_result)) == 0
        assert shuffle_result.dtypes == broadcast_result.dtypes
        assert_same_rows(shuffle_result, broadcast_result)


def test_directory_packs_lot_columns_before_shuffle(spark, silver, output):
    publish_gold(output.table(SILVER), output)
    lookup = output.table(LOT_LOOKUP)
    with temporary_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), written_plans() as written:
        directory = publish_directory(lookup, output)
    assert (
        count_column_shuffles("property_address", *(plan for _, plan in written)) == 0
    )
    assert_same_rows(directory.select(*lookup.read().columns), lookup.read())
    assert collect_sorted_tuples(
        directory, "bbl", "total_requests", "repeated_problem_types"
    ) == [(LOT_A, 80, 1), (LOT_B, 40, 1)]


def test_quality_checks_shuffle_ids_once_and_detect_duplicates_when_lots_exceed_broadcast_limit(
    spark, lots
):
    with temporary_settings(
        spark,
        LOW_BROADCAST_LIMIT_SETTINGS | {"spark.sql.autoBroadcastJoinThreshold": "0"},
    ):
        silver_build = build_silver(
            raw_requests(spark, REQUEST_RECORDS), lots, SNAPSHOT_AS_OF
        )
        assert (
            count_column_shuffles(
                "request_id", *map(physical_plan, silver_build.counts())
            )
            == 1
        )
        counts = enforce_counts(silver_build.counts(), PUBLISHING_CHECKS)
        assert (
            counts["silver_rows"],
            counts["silver_ids"],
            counts["matched_rows"],
        ) == (200, 200, 120)

        duplicated_lookup = replace(
            silver_build.lookup,
            table=silver_build.lookup.table.union(silver_build.lookup.table),
        )
        with pytest.raises(
            QualityGateError, match="enrichment_keeps_rows, expected=200, actual=320"
        ):
            enforce_counts(
                replace(silver_build, lookup=duplicated_lookup).counts(),
                PUBLISHING_CHECKS,
            )
        duplicated_requests = silver_build.screened._replace(
            usable=silver_build.screened.usable.union(silver_build.screened.usable)
        )
        with pytest.raises(
            QualityGateError, match="request_ids_unique, expected=400, actual=200"
        ):
            enforce_counts(
                replace(silver_build, screened=duplicated_requests).counts(),
                PUBLISHING_CHECKS,
            )


def test_gold_repeat_problems_shuffle_lot_aggregates_once(silver):
    problems = find_repeat_problems_from_aggregates(
        store(build_lot_aggregates(silver), "tallies")
    )
    assert count_column_shuffles("bbl", physical_plan(problems)) == 1
    assert collect_sorted_tuples(problems, "bbl", "request_count", "active_months") == [
        (LOT_A, 80, 3),
        (LOT_B, 40, 3),
    ]
    assert_same_rows(problems, find_repeat_problems(silver.filter(is_matched())))


def test_lots_are_not_replicated_to_every_shuffle_partition_of_large_month(
    spark, monkeypatch
):
    monkeypatch.setattr(gathering, "ROWS_PER_TASK", 100)
    bbls = [str(2000010000 + i) for i in range(100)]
    requests = raw_requests(spark, [request(i, bbl=bbls[i % 100]) for i in range(1000)])
    with temporary_settings(spark, LOW_BROADCAST_LIMIT_SETTINGS):
        silver = build_silver(
            requests, raw_lots(spark, map(lot, bbls)), SNAPSHOT_AS_OF, CITY_TIME_ZONE
        ).requests
        partitioned_rows = collect_sorted_tuples(
            silver.select(F.spark_partition_id(), "bbl", "lot_lotarea", "created_at")
        )
    assert [row[2:] for row in partitioned_rows] == [
        (2000, datetime(2021, 3, 4, 15))
    ] * 1000
    assert len(set(partitioned_rows)) < len(bbls) + 2 * len(
        {row[0] for row in partitioned_rows}
    )
