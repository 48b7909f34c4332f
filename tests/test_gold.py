"""Tests for the Gold tables using small, hand-computed inputs on both sides of each threshold."""

from datetime import datetime

import pytest

from civicmill.plans import demand, peers, properties, resolution
from civicmill.settings import Thresholds
from tests.building import (
    LOT_A,
    LOT_B,
    LOT_C,
    cleaned_lots,
    cleaned_requests,
    make_dataframe,
    lot,
    numbered,
    request,
)
from tests.comparing import assert_same_rows, collect_records, collect_sorted_tuples

JANUARY = datetime(2020, 1, 31, 23)
FEBRUARY = datetime(2020, 2, 1, 1)
NEXT_JANUARY = datetime(2021, 1, 31)


def test_complaint_ranking_breaks_ties_by_name_and_excludes_null_types(spark):
    requests = cleaned_requests(
        spark,
        numbered(request(0, problem=name) for name in ["b", "B ", "a", "a", None]),
    )
    assert collect_sorted_tuples(demand.aggregate_by_complaint_borough(requests)) == [
        ("BRONX", "A", 2, 1, 50.0),
        ("BRONX", "B", 2, 2, 50.0),
    ]


def test_unknown_areas_are_grouped_separately(spark):
    unknown_area_request = request(
        3, borough=None, community_board="?", problem=None, bbl=None
    )
    requests = cleaned_requests(
        spark, [request(1), request(2, bbl=LOT_B), unknown_area_request]
    )
    expected = [(None, None, 2021, 3, 1, 0, 0), ("BRONX", "01 BRONX", 2021, 3, 2, 1, 2)]
    assert collect_sorted_tuples(demand.aggregate_by_area_month(requests)) == expected


def test_duration_statistics(spark):
    raw = [
        *(request(0, hours=hours) for hours in (1, 2, 3, 4, None)),
        request(0, status=None),
    ]
    assert collect_records(
        resolution.aggregate_by_agency_complaint(cleaned_requests(spark, numbered(raw)))
    ) == [
        {
            "agency": "ROADS",
            "complaint_type": "Pothole",
            "total_requests": 6,
            "closed_with_valid_time": 4,
            "num_unresolved": 1,
            "median_hours": 2.0,
            "p90_hours": 4.0,
            "avg_hours": 2.5,
            "stddev_hours": 1.29,
            "pct_unresolved": 16.67,
            "cv_hours": 0.52,
            "enough_data": False,
        }
    ]


def test_duration_statistics_at_and_below_min_sample_size(spark):
    raw = [
        request(0, hours=hours + 1, agency=f"N{count}")
        for count in (1, 29, 30)
        for hours in range(count)
    ]
    requests = cleaned_requests(
        spark, numbered([*raw, request(0, hours=None, agency="N0")])
    )
    columns = ["agency", "median_hours", "p90_hours", "cv_hours", "enough_data"]
    assert collect_sorted_tuples(
        resolution.aggregate_by_agency_complaint(requests), *columns
    ) == [
        ("N0", None, None, None, False),
        ("N1", 1.0, 1.0, None, False),
        ("N29", 15.0, 27.0, 0.57, False),
        ("N30", 15.0, 27.0, 0.57, True),
    ]


def test_quantiles_of_a_large_group_are_exact(spark):
    count = 200_000
    requests = spark.range(count).selectExpr(
        "'Closed' AS status", f"(id * 7919 % {count} + 1) / 1 AS resolution_hours"
    )
    actual = collect_sorted_tuples(
        resolution.compute_duration_statistics(requests, ["status"]),
        "median_hours",
        "p90_hours",
        "stddev_hours",
    )
    assert actual == [(100_000, 180_000, 57_735.17)]


def test_final_statuses_are_configurable(spark):
    requests = cleaned_requests(
        spark, [request(1, hours=None), request(2, hours=None, status="cancel")]
    )
    custom_thresholds = Thresholds(final_statuses=("Closed", "Cancel"))
    assert collect_sorted_tuples(
        resolution.aggregate_by_borough_month(requests), "num_unresolved"
    ) == [(2,)]
    assert collect_sorted_tuples(
        resolution.aggregate_by_borough_month(requests, custom_thresholds),
        "num_unresolved",
    ) == [(1,)]


def test_property_profile(spark):
    raw = [
        request(1, JANUARY, 1, borough="QUEENS"),
        request(2, NEXT_JANUARY, 1.01, problem="Noise"),
        request(3, NEXT_JANUARY, None, problem=None, agency=None, borough=None),
        request(4, bbl=LOT_C),
    ]
    requests = cleaned_requests(spark, raw)
    lots = cleaned_lots(spark, [lot(LOT_A, unitsres="0"), lot(LOT_B)])
    profiles = properties.build_profile(requests, lots)
    activity = properties.compute_activity(requests, lots)
    assert collect_records(profiles) == [
        {
            "bbl": LOT_A,
            "total_requests": 3,
            "unique_complaint_types": 2,
            "unique_agencies": 1,
            "active_months": 2,
            "first_request": JANUARY,
            "last_request": NEXT_JANUARY,
            "avg_resolution_hours": 1.01,
            "borough": "BRONX",
            "land_use": "1",
            "building_class": "A1",
            "residential_units": 0,
            "year_built": 1926,
            "unit_band": "0 (non-res)",
            "requests_per_res_unit": None,
            "building_age": 100,
        }
    ]
    assert_same_rows(activity, profiles.select(*activity.columns))


def test_repeat_problem_requires_three_requests_across_two_months(spark):
    times_by_problem = {
        "b": [JANUARY, JANUARY, FEBRUARY],
        "a": [JANUARY, JANUARY, NEXT_JANUARY],
        "burst": [JANUARY] * 4,
        "rare": [JANUARY, FEBRUARY],
        None: [JANUARY, FEBRUARY] * 2,
    }
    requests = cleaned_requests(
        spark,
        numbered(
            request(0, created_at, problem=name)
            for name in times_by_problem
            for created_at in times_by_problem[name]
        ),
    )
    problems = properties.find_repeat_problems(requests)
    assert collect_sorted_tuples(
        problems, "complaint_type", "request_count", "span_days"
    ) == [("A", 3, 366), ("B", 3, 1)]
    summary = properties.repeat_summary(
        problems,
        properties.compute_activity(requests, cleaned_lots(spark, [lot(LOT_A)])),
    )
    assert collect_sorted_tuples(
        summary, "top_repeated_type", "repeated_requests", "repeat_share"
    ) == [("A", 6, 37.5)]


@pytest.mark.parametrize(
    ("totals", "flagged", "percentile"),
    [
        ([1] * 9 + [3], True, 100.0),
        ([1] * 8 + [3, 3], False, 88.89),
        ([2] * 9 + [5], False, 100.0),
        ([1] * 8 + [50], False, 100.0),
        ([7], False, 0.0),
    ],
    ids=[
        "stands out",
        "not above the 90th percentile",
        "under three times the median",
        "too few peers",
        "alone",
    ],
)
def test_peer_outlier_flag_and_percentile_for_busiest_property(
    spark, totals, flagged, percentile
):
    schema = (
        "bbl int, total_requests long, unit_band string, borough string, land_use string, building_class string, "
        "residential_units long"
    )
    rows = [
        {"bbl": bbl, "total_requests": total, "unit_band": "1-2"}
        for bbl, total in enumerate(totals)
    ]
    comparison_df = peers.compare_to_peers(make_dataframe(spark, schema, rows))
    *_, busiest = collect_sorted_tuples(
        comparison_df,
        "total_requests",
        "peer_borough",
        "is_unusually_high",
        "peer_percentile",
    )
    assert busiest == (max(totals), "UNKNOWN", flagged, percentile)


def test_type_variety_preserves_counts_for_null_grouping_key(spark):
    land_uses = {f"30000100{i:02}": None if i < 30 else "1" for i in range(59)}
    raw = [
        *(request(0, bbl=bbl) for bbl in land_uses),
        request(0, bbl="3000010000", problem="Noise", agency=None),
    ]
    lots = cleaned_lots(
        spark, [lot(bbl, landuse=code) for bbl, code in land_uses.items()]
    )
    assert collect_sorted_tuples(
        properties.compute_type_variety(cleaned_requests(spark, numbered(raw)), lots)
    ) == [
        (None, "A1", 30, 31, 1.03, 1.0, 2, 1, True),
        ("1", "A1", 29, 29, 1.0, 1.0, 1, 1, False),
    ]
