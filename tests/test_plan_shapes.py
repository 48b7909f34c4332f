"""Tests for physical plan properties that matter at scale but are not visible in results on small tables."""

import re

from civicmill.jobs.gold import publish_gold
from civicmill.jobs.layout import SILVER
from civicmill.jobs.silver import publish_silver
from civicmill.operators.joins import BROADCAST_LIMIT_SETTING
from civicmill.plans.silver import build_silver
from civicmill.queries import cleaning, feeds, gold, profiles, reports
from civicmill.session import temporary_settings
from civicmill.settings import SNAPSHOT_AS_OF
from civicmill.sources.raw import read_lots, read_requests
from civicmill.sources.schemas import REQUESTS
from tests.comparing import physical_plan, written_plans


def scanned_columns(plan: str) -> list[set[str]]:
    """Return the columns read by each Parquet scan, narrowest scan first."""
    outputs = re.findall(r"\) Scan parquet\s*\nOutput \[\d+\]: (.*)", plan)
    return sorted((set(re.findall(r"(\w+)#", output)) for output in outputs), key=len)


def test_cleaning_prunes_columns_and_does_not_shuffle(spark, city_data):
    plan = physical_plan(cleaning.clean_request_keys(spark, city_data))
    assert scanned_columns(plan) == [{"unique_key", "bbl"}]
    assert "Exchange" not in plan


def count_table_scans(table: str, plans: list[str]) -> int:
    return sum(len(re.findall(rf"Location: .*/{table}", plan)) for plan in plans)


def test_only_duplicate_ids_are_fingerprinted_and_hot_keys_are_reduced_before_shuffle(
    spark, city_data
):
    with temporary_settings(spark, {"spark.sql.debug.maxToStringFields": "100"}):
        plan = physical_plan(gold.demand_by_complaint_borough(spark, city_data))
    *id_hash_scans, main_scan, duplicates_scan = scanned_columns(plan)
    assert all(columns == {"_hash"} for columns in id_hash_scans)
    assert main_scan == {"unique_key", "created_date", "problem", "borough"}
    assert duplicates_scan == set(REQUESTS.columns)
    assert plan.count("sha2(") == 1
    assert "row_number(), 1, Partial" in plan


def test_duplicate_ids_above_broadcast_limit_use_one_scan_and_column_pruned_shuffle(
    spark, city_data
):
    with temporary_settings(
        spark,
        {"spark.sql.debug.maxToStringFields": "100", BROADCAST_LIMIT_SETTING: "100"},
    ):
        plan = physical_plan(gold.demand_by_complaint_borough(spark, city_data))
    assert scanned_columns(plan) == [set(REQUESTS.columns)] and "Join" not in plan
    assert (
        max(map(int, re.findall(r"\) Exchange\nInput \[(\d+)\]", plan))) == 6
    ), "four columns, the ID and the hash"


def test_silver_scans_input_four_times_and_gold_five_times(spark, city_data, output):
    requests = read_requests(spark, city_data)
    lots = read_lots(spark, city_data)
    check_plans = list(
        map(physical_plan, build_silver(requests, lots, SNAPSHOT_AS_OF).counts())
    )
    with written_plans() as write_plans:
        publish_silver(requests, lots, output, SNAPSHOT_AS_OF)
        publish_gold(output.table(SILVER), output)
    plans = [*check_plans, *(plan for _, plan in write_plans)]
    assert (
        count_table_scans("service_requests.parquet", plans),
        count_table_scans(SILVER, plans),
    ) == (4, 5)


def test_silver_checks_skip_timestamp_parsing_and_rebalancing(spark, city_data):
    silver = build_silver(
        read_requests(spark, city_data), read_lots(spark, city_data), SNAPSHOT_AS_OF
    )
    (plan,) = (
        plan
        for plan in map(physical_plan, silver.counts())
        if "service_requests" in plan
    )
    assert "created_date" not in plan and "REBALANCE" not in plan


def test_sampling_precedes_first_shuffle_and_snapshot_diff_does_not_rescan_source(
    spark, city_data
):
    with written_plans() as write_plans:
        profiles.sample_by_hash(spark, city_data)
    (plan,) = (plan for _, plan in write_plans if "service_requests" in plan)
    assert plan.index("md5(") < plan.index(") Exchange")
    assert (
        count_table_scans(
            "service_requests.parquet",
            [physical_plan(feeds.snapshot_changes(spark, city_data))],
        )
        == 0
    )


def test_created_date_is_parsed_once_across_validation_rules(spark, city_data):
    assert (
        physical_plan(gold.demand_by_area_month(spark, city_data)).count("M/d/yyyy")
        == 1
    )


def test_top_n_avoids_global_sort(spark, city_data):
    plan = physical_plan(reports.report_busiest_properties(spark, city_data))
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan


def test_silver_codegen_stays_within_jit_method_size_limit(spark, city_data):
    silver = build_silver(
        read_requests(spark, city_data), read_lots(spark, city_data), SNAPSHOT_AS_OF
    )
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        method_sizes = re.findall(
            r"maxMethodCodeSize:(\d+)", physical_plan(silver.requests, "codegen")
        )
    assert max(map(int, method_sizes)) <= 8000
