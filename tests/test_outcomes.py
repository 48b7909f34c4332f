"""Tests for due date compliance, outcomes, delays, trends and rates using small, hand-computed inputs."""

from datetime import datetime, timedelta
from math import exp, log, sqrt

import pytest

from civicmill.plans import categories, demand, outcomes, properties, resolution
from civicmill.settings import SNAPSHOT_AS_OF
from tests.building import (
    LOT_A,
    LOT_B,
    LOT_C,
    CREATED_AT,
    cleaned_lots,
    cleaned_requests,
    format_export_time,
    lot,
    numbered,
    request,
)
from tests.comparing import collect_records, collect_sorted_tuples


def test_due_date_is_inclusive_and_invalid_due_dates_are_ignored(spark):
    def make_due_date(hours: float) -> str:
        return format_export_time(CREATED_AT + timedelta(hours=hours))

    raw = [
        request(0, hours=hours, due_date=make_due_date(2))
        for hours in (1, 2, 3, None, 0)
    ]
    raw += [
        request(0, due_date=make_due_date(-1)),
        request(0, agency="NONE"),
        request(0, hours=None, agency=None, due_date=make_due_date(10**5)),
    ]
    compliance_df = resolution.due_date_compliance(
        cleaned_requests(spark, numbered(raw)), SNAPSHOT_AS_OF
    )
    assert collect_sorted_tuples(compliance_df) == [
        (None, "Pothole", 1, 0, 0, 0, None),
        ("ROADS", "Pothole", 5, 2, 1, 1, 66.67),
    ]


def test_zip_code_trend_uses_calendar_months(spark):
    months = [(2020, 1)] * 3 + [(2020, 2), (2021, 1), (2022, 6)]
    raw = [
        *(request(0, datetime(*month, 1)) for month in months),
        request(0, incident_zip=None),
    ]
    assert collect_sorted_tuples(
        demand.compute_trend_by_zip(cleaned_requests(spark, numbered(raw))).drop(
            "incident_zip"
        )
    ) == [
        (2020, 1, 3, 0, None, 3),
        (2020, 2, 1, 0, None, 4),
        (2021, 1, 1, 3, -66.67, 2),
        (2022, 6, 1, 0, None, 1),
    ]


def test_rates_include_lots_without_requests_and_exclude_lots_without_size(spark):
    lots = [
        lot(LOT_A),
        lot(LOT_B, yearbuilt="1929"),
        lot(LOT_C, unitsres="0"),
        lot("2000010004", yearbuilt="0", unitsres=None),
    ]
    requests = cleaned_requests(
        spark, numbered([request(0)] * 3 + [request(0, bbl=LOT_C)] * 6)
    )
    rates_df = properties.compute_rates_by_building_age(
        requests, cleaned_lots(spark, lots)
    )
    assert collect_sorted_tuples(rates_df) == [
        ("1", None, 1, 0, 0, None, 0.0),
        ("1", 1920, 3, 2, 9, 0.75, 2.0),
    ]


def test_outcome_is_longest_standard_prefix_ending_at_word_boundary(spark):
    descriptions = [
        "Fixed.",
        " Fixed.\n",
        "Fixed. Twice.",
        "Fixed. Twice. Really",
        "Fixed. Twice.x",
        "Fixed.x",
        "fixed.",
        " ",
        None,
    ]
    raw = [
        request(0, hours=hours, resolution_description=text)
        for hours, text in enumerate(descriptions, 1)
    ]
    raw += [
        request(0, hours=0, agency=None, resolution_description="Fixed.\tTwice."),
        request(0, hours=None, resolution_description="fixed."),
    ]
    assert collect_sorted_tuples(
        outcomes.summarize_resolution_outcomes(
            cleaned_requests(spark, numbered(raw)), min_requests=2
        )
    ) == [
        (None, "Fixed. Twice.", 1, 100.0, None),
        ("ROADS", "(missing)", 2, 22.22, 8.5),
        ("ROADS", "(other)", 2, 22.22, 6.5),
        ("ROADS", "Fixed.", 3, 33.33, 2.67),
        ("ROADS", "Fixed. Twice.", 2, 22.22, 3.5),
    ]


def test_board_delay_adjusts_for_complaint_type_mix(spark):
    raw = [
        request(0, hours=7),
        request(0, hours=999, problem="Tree"),
        request(0, hours=1, community_board=None),
        request(0, hours=None),
    ]
    records = collect_records(
        outcomes.compute_delay_by_board(cleaned_requests(spark, numbered(raw)))
    )
    delay_by_board = {row.pop("community_board"): row for row in records}
    margin = 1.96 * log(2) / 2
    expected = [
        2,
        sqrt(2),
        sqrt(2) * exp(-margin),
        sqrt(2) * exp(margin),
        exp(log(2) / sqrt(2)),
        False,
    ]
    assert list(delay_by_board["01 BRONX"].values()) == pytest.approx(expected)
    assert list(delay_by_board[None].values()) == [1, 0.5, None, None, None, False]


def test_spelling_variants_merge_into_one_repeat_problem(spark):
    raw = [request(1), request(2, problem="Potholes"), request(3, datetime(2021, 5, 1))]
    requests = cleaned_requests(spark, raw)
    lots = cleaned_lots(spark, [lot(LOT_A)])
    assert properties.find_repeat_problems(requests).isEmpty()
    assert collect_sorted_tuples(
        categories.merged_repeat_problems(requests, lots),
        "bbl",
        "complaint_type",
        "request_count",
    ) == [(LOT_A, "Pothole", 3)]
