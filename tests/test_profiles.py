"""Test data profiles and quality summaries against hand-computed results, using deliberately malformed raw rows."""

from datetime import datetime

import pytest

from civicmill.plans import profiles, quality
from civicmill.plans.silver import build_silver
from civicmill.settings import SNAPSHOT_AS_OF
from tests.building import (
    LOT_A,
    LOT_B,
    LOT_C,
    CREATED_AT,
    make_dataframe,
    lot,
    raw_lots,
    raw_requests,
    request,
)
from tests.comparing import collect_records, collect_sorted_tuples

PLACEHOLDER = datetime(1899, 12, 31, 19)
FUTURE = datetime(2030, 1, 1)

REQUESTS = [
    request(1, latitude="40.7", longitude="-73.9", due_date="03/05/2021 10:00:00 AM"),
    request(1, latitude="40.7", longitude="-73.9", due_date="03/05/2021 10:00:00 AM"),
    request(
        " 2",
        hours=None,
        status=" open",
        problem=" pothole",
        problem_detail="n/a",
        bbl=" ",
        incident_zip="10451-1234",
    ),
    request(
        3,
        closed_date="12/31/1899 07:00:00 PM",
        bbl="123",
        community_board="13 BRONX",
        agency="N/A",
        latitude="x",
    ),
    request(
        4,
        hours=-1,
        bbl=LOT_C,
        borough="Atlantis",
        community_board="26 BRONX",
        address_type=" BBL",
        latitude="1",
    ),
    request(
        5,
        created_date="2021-03-04 10:00:00",
        closed_date="01/01/2030 12:00:00 AM",
        incident_zip=None,
    ),
    request(
        6,
        created_date="soon",
        closed_date="never",
        status=None,
        community_board="north",
        incident_zip="1",
    ),
    request(
        "x7",
        created_date=None,
        problem=" ",
        agency=None,
        borough=None,
        bbl="123",
        community_board="Unspecified",
    ),
    request(None, hours=0, bbl="12345"),
]
LOTS = [
    lot(LOT_A, unitsres="1,200", bldgarea="1,000,001", yearbuilt="1671"),
    lot(LOT_B, unitsres="0", bldgarea="0", yearbuilt="0"),
    lot(f" {LOT_B}", unitsres="-1", bldgarea="0", landuse=None, yearbuilt="19x"),
    lot(None, unitsres=" ", bldgarea="1000000", yearbuilt=None),
    lot("7", unitsres=None, bldgarea="big"),
]


@pytest.fixture(scope="module")
def requests(spark):
    return raw_requests(spark, REQUESTS)


@pytest.fixture(scope="module")
def lots(spark):
    return raw_lots(spark, LOTS)


def get_nonzero_metrics(summary_df) -> dict:
    """Return the nonzero metrics from a single-row summary."""
    (row,) = collect_records(summary_df)
    return {name: value for name, value in row.items() if value != 0}


def test_request_summary_metrics(requests):
    assert get_nonzero_metrics(profiles.summarize_requests(requests)) == {
        "record_count": 9,
        "distinct_nonblank_complaint_types": 2,
        "distinct_nonmissing_bbls": 4,
        "missing_unique_keys": 1,
        "invalid_unique_key_formats": 1,
        "missing_created_dates": 1,
        "invalid_created_dates": 2,
        "missing_closed_dates": 1,
        "invalid_closed_dates": 1,
        "missing_bbls": 1,
        "invalid_nonmissing_bbls": 3,
        "valid_format_bbls": 5,
        "missing_status": 1,
        "missing_complaint_type": 1,
        "missing_agency": 1,
        "missing_borough": 1,
        "missing_latitude": 6,
        "missing_longitude": 7,
        "records_missing_either_coordinate": 7,
        "earliest_valid_created_at": CREATED_AT,
        "latest_valid_created_at": CREATED_AT,
        "earliest_valid_closed_at": PLACEHOLDER,
        "latest_valid_closed_at": FUTURE,
        "closed_before_created": 2,
    }


def test_lot_summary_metrics(lots):
    assert get_nonzero_metrics(profiles.summarize_lots(lots)) == {
        "record_count": 5,
        "unusable_bbls": 2,
        "repeated_bbls": 1,
        "unitsres_null": 1,
        "unitsres_empty": 1,
        "unitsres_zero": 1,
        "unitsres_invalid": 1,
        "unitsres_comma_formatted": 1,
        "bldgarea_zero": 2,
        "bldgarea_invalid": 1,
        "yearbuilt_null": 1,
        "yearbuilt_zero": 1,
        "yearbuilt_invalid": 1,
        "earliest_year": 1671,
        "latest_year": 1926,
        "max_bldgarea": 1_000_001,
        "bldgarea_above_million": 1,
    }


def test_completeness_distinguishes_nulls_blanks_and_placeholders(spark):
    df = make_dataframe(
        spark, "a string, b string", [(None, " n/a "), ("  ", "\t"), ("", "NA")]
    )
    assert collect_sorted_tuples(profiles.measure_completeness(df)) == [
        ("a", 3, 1, 2, 0),
        ("b", 3, 0, 0, 1),
    ]


def test_top_categories_report_percent_of_all_rows_and_break_ties_by_name(requests):
    assert collect_sorted_tuples(
        profiles.get_top_categories(requests, {"problem": 2, "status": None})
    ) == [
        ("problem", 1, "Pothole", 7, 77.78),
        ("problem", 2, "(missing)", 1, 11.11),
        ("status", 1, "Closed", 7, 77.78),
        ("status", 2, "(missing)", 1, 11.11),
        ("status", 3, "open", 1, 11.11),
    ]


def test_counts_records_by_format_class(requests, lots):
    assert collect_sorted_tuples(profiles.count_request_formats(requests)) == [
        ("bbl", "invalid", 3),
        ("bbl", "missing", 1),
        ("bbl", "valid", 5),
        ("community_board", "numbered_format", 7),
        ("community_board", "unexpected", 1),
        ("community_board", "unspecified", 1),
        ("incident_zip", "five_digit", 6),
        ("incident_zip", "missing", 1),
        ("incident_zip", "unexpected", 1),
        ("incident_zip", "zip_plus_four", 1),
        ("unique_key", "invalid", 1),
        ("unique_key", "missing", 1),
        ("unique_key", "valid", 7),
    ]
    unit_formats = collect_sorted_tuples(
        profiles.count_lot_formats(lots).filter("column_name = 'unitsres'"),
        "format_class",
        "records",
    )
    assert unit_formats == [
        ("comma_formatted", 1),
        ("missing", 2),
        ("unexpected", 1),
        ("valid_integer", 1),
    ]


def test_counts_key_lengths_and_finds_duplicate_keys(requests, lots):
    expected_lengths = [
        ("invalid_format", 3, 2),
        ("invalid_format", 5, 1),
        ("missing", None, 1),
        ("valid_format", 10, 5),
    ]
    assert (
        collect_sorted_tuples(profiles.count_key_lengths(requests)) == expected_lengths
    )
    assert collect_sorted_tuples(profiles.find_duplicate_keys(lots, "bbl")) == [
        (LOT_B, 2)
    ]
    assert (
        collect_sorted_tuples(profiles.find_duplicate_keys(requests, "landmark")) == []
    )


def test_invalid_keys_are_ranked_per_length(requests, lots):
    limits = {"request_bbl": 1, "request_zip": 1, "board_number": 1, "lot_units": 2}
    assert collect_sorted_tuples(
        profiles.get_top_invalid_values(requests, lots, limits)
    ) == [
        ("board_number", None, 1, "13 BRONX", 1),
        ("lot_units", None, 1, " ", 1),
        ("lot_units", None, 2, "-1", 1),
        ("request_bbl", 3, 1, "123", 2),
        ("request_bbl", 5, 1, "12345", 1),
        ("request_zip", None, 1, "1", 1),
    ]


def test_suspicious_requests_preserve_source_values(requests):
    assert collect_sorted_tuples(
        profiles.find_suspicious_requests(requests),
        "finding",
        "unique_key",
        "community_board",
    ) == [
        ("address_type_bbl", "4", "26 BRONX"),
        ("missing_problem", "x7", "Unspecified"),
        ("unexpected_board", "6", "north"),
    ]


def test_summarizes_dates_by_column_and_status(requests):
    due_at = datetime(2021, 3, 5, 10)
    assert collect_sorted_tuples(profiles.summarize_date_ranges(requests)) == [
        ("closed_date", 1, 1, PLACEHOLDER, FUTURE, 2),
        ("created_date", 1, 2, CREATED_AT, CREATED_AT, 0),
        ("due_date", 7, 0, due_at, due_at, 0),
        ("resolution_action_updated_date", 9, 0, None, None, 0),
    ]
    assert collect_sorted_tuples(profiles.count_dates_by_status(requests)) == [
        (None, 1, 1, 0, 1),
        ("Closed", 7, 6, 2, 7),
        ("open", 1, 1, 0, 0),
    ]


def test_finds_extreme_close_dates_and_largest_lots(requests, lots):
    extreme_dates = collect_sorted_tuples(
        profiles.find_extreme_close_dates(requests, limit=2),
        "extreme",
        "place",
        "unique_key",
    )
    assert extreme_dates == [
        ("latest", 1, "5"),
        ("latest", 2, "1"),
        ("oldest", 1, "3"),
        ("oldest", 2, "4"),
    ]
    largest_lots = collect_sorted_tuples(
        profiles.get_largest_lots(lots, limit=3), "place", "bbl", "building_area"
    )
    assert largest_lots == [
        (1, LOT_A, 1_000_001),
        (2, None, 1_000_000),
        (3, f" {LOT_B}", 0),
    ]


def test_lot_measure_ranges_construction_years_and_inconsistencies(lots):
    ranges = profiles.summarize_measure_ranges(lots).filter(
        "column_name IN ('bldgarea', 'residential_units')"
    )
    assert collect_sorted_tuples(ranges) == [
        ("bldgarea", 1, 2, 1_000_000, 1_000_001, 1),
        ("residential_units", 2, 1, -1, 1200, 0),
    ]
    expected_years = [
        (None, "invalid", 1),
        (None, "missing", 2),
        (1671, "valid", 1),
        (1926, "valid", 1),
    ]
    assert (
        collect_sorted_tuples(profiles.count_by_construction_year(lots))
        == expected_years
    )
    assert collect_sorted_tuples(profiles.find_inconsistent_lots(lots)) == [
        ("residential_exceeds_total", None, 1),
        ("zero_area_by_land_use", None, 1),
        ("zero_area_by_land_use", "1", 1),
        ("zero_area_residential_by_class", "A1", 1),
    ]


def test_cleaning_impact_and_examples(requests):
    expected_impact = [
        ("agency", 9, 1, 0, 0, 1),
        ("complaint_detail", 9, 1, 1, 0, 0),
        ("complaint_type", 9, 1, 1, 1, 0),
    ]
    assert (
        collect_sorted_tuples(quality.measure_cleaning_impact(requests))
        == expected_impact
    )
    assert collect_sorted_tuples(quality.cleaning_examples(requests, limit=1)) == [
        ("bbl", 1, "123", None, 2),
        ("borough", 1, "Atlantis", "ATLANTIS", 1),
        ("community_board", 1, "Unspecified", None, 1),
        ("complaint_detail", 1, "n/a", None, 1),
        ("complaint_type", 1, " ", None, 1),
        ("incident_zip", 1, "1", None, 1),
    ]


def test_counts_field_and_lifecycle_defects(requests):
    assert get_nonzero_metrics(quality.count_field_defects(requests)) == {
        "total_requests": 9,
        "missing_request_ids": 1,
        "invalid_request_ids": 1,
        "missing_bbl": 1,
        "invalid_bbl": 3,
        "bbl_join_eligible_count": 5,
        "unexpected_borough": 1,
        "invalid_board_numbers": 1,
        "special_area_boards": 1,
        "unexpected_board": 1,
        "missing_zip": 1,
        "invalid_zip": 2,
        "missing_complaint_type": 1,
        "missing_complaint_detail": 1,
        "missing_agency": 1,
        "rows_with_invalid_fields": 6,
    }
    assert get_nonzero_metrics(
        quality.count_lifecycle_defects(requests, SNAPSHOT_AS_OF)
    ) == {
        "total_requests": 9,
        "created_at_missing": 1,
        "closed_at_missing": 1,
        "created_at_parse_failed": 1,
        "closed_at_parse_failed": 1,
        "closed_at_before_1900": 1,
        "closed_at_is_future": 1,
        "closed_before_created": 1,
        "requests_with_resolution_hours": 2,
        "requests_without_resolution_hours": 7,
    }


def test_status_counts_sum_to_row_count_for_each_column(requests, lots):
    counts = quality.count_statuses(requests, lots, SNAPSHOT_AS_OF)
    assert collect_sorted_tuples(
        counts.filter("column_name IN ('status', 'bbl_status')")
    ) == [
        ("lots", "bbl_status", "invalid", 1),
        ("lots", "bbl_status", "missing", 1),
        ("lots", "bbl_status", "valid", 3),
        ("requests", "bbl_status", "invalid", 3),
        ("requests", "bbl_status", "missing", 1),
        ("requests", "bbl_status", "valid", 5),
        ("requests", "status", None, 1),
        ("requests", "status", "Closed", 7),
        ("requests", "status", "Open", 1),
    ]
    totals = collect_sorted_tuples(
        counts.groupBy("dataset", "column_name").sum("records").drop("column_name")
    )
    assert totals == [("lots", 5)] * 6 + [("requests", 9)] * 8


def test_counts_closing_states(requests):
    assert collect_sorted_tuples(
        quality.count_closing_states(requests, SNAPSHOT_AS_OF)
    ) == [
        (None, "unreadable", 1),
        ("Closed", "after_creation", 2),
        ("Closed", "at_creation", 1),
        ("Closed", "creation_unknown", 1),
        ("Closed", "future", 1),
        ("Closed", "placeholder", 1),
        ("Closed", "reversed_same_day", 1),
        ("Open", "missing", 1),
    ]


def test_ledger_quarantine_reasons_and_match_coverage_reconcile_with_input(
    requests, lots
):
    assert collect_sorted_tuples(
        quality.build_reconciliation_ledger(
            quality.classify_requests(requests, SNAPSHOT_AS_OF)
        )
    ) == [(9, 5, 1, 4, 4, 1)]
    silver = build_silver(requests, lots, SNAPSHOT_AS_OF)
    quarantines = {
        "ids": silver.screened.rejected_ids,
        "dates": silver.screened.rejected_dates,
        "lots": silver.lots.rejected,
    }
    assert collect_sorted_tuples(quality.count_quarantine_reasons(quarantines)) == [
        ("dates", "invalid_created_at", 1),
        ("ids", "duplicate_request_id", 1),
        ("ids", "invalid_request_id", 1),
        ("ids", "missing_request_id", 1),
        ("lots", "duplicate_bbl", 2),
        ("lots", "invalid", 1),
        ("lots", "missing", 1),
    ]
    assert collect_sorted_tuples(quality.compute_match_coverage(silver.requests)) == [
        ("invalid_bbl", "unmatched", 1, 20.0),
        ("matched", "matched", 2, 40.0),
        ("missing_bbl", "unmatched", 1, 20.0),
        ("unmatched_valid_bbl", "unmatched", 1, 20.0),
    ]


def test_borough_conflicts_require_valid_borough_and_mismatched_board_or_bbl(spark):
    rows = [("QUEENS", "01 BRONX", LOT_A)] * 2 + [
        ("BRONX", "02 QUEENS", LOT_A),
        ("QUEENS", None, None),
        ("ATLANTIS", "01 BRONX", LOT_A),
    ]
    assert collect_sorted_tuples(
        quality.find_borough_conflicts(
            make_dataframe(
                spark, "borough string, community_board string, bbl string", rows
            )
        )
    ) == [
        ("bbl", "QUEENS", "BRONX", 2),
        ("community_board", "BRONX", "QUEENS", 1),
        ("community_board", "QUEENS", "BRONX", 2),
    ]
