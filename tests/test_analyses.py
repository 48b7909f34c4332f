"""Tests for analyses outside the Gold layer: rule edge cases and the accuracy of approximate results."""

from collections import Counter
from datetime import date, datetime, timedelta
from math import sqrt

import pytest
from pyspark.sql import functions as F

from civicmill.plans import (
    addresses,
    categories,
    demand,
    hotspots,
    incidents,
    resolution,
)
from civicmill.queries.analyses import approx_demand_rollup, merge_equivalent_categories
from civicmill.queries.plain_sql import load_sql
from civicmill.queries.profiles import sample_seeded
from civicmill.queries.shared import load_usable_lots, load_usable_requests
from tests.building import (
    LOT_A,
    LOT_B,
    LOT_C,
    CREATED_AT,
    cleaned_lots,
    cleaned_requests,
    lot,
    numbered,
    request,
)
from tests.comparing import collect_records, run_sql, collect_sorted_tuples


def time_after_creation(**offset: float) -> datetime:
    return CREATED_AT + timedelta(**offset)


def test_incidents_link_reports_transitively_by_lot_and_street(spark):
    raw = [
        request(9),
        request(10),
        request(3, time_after_creation(hours=24), street_name="Elm Street"),
        request(4, time_after_creation(hours=48), bbl=LOT_B, street_name=" ELM STREET"),
        request(5, time_after_creation(hours=72, seconds=1), bbl=LOT_B),
        request(6, problem="Noise"),
        *(request(key, bbl=None, street_name=" ") for key in (7, 8)),
    ]
    linked = incidents.link_reports(cleaned_requests(spark, raw))
    assert collect_sorted_tuples(linked) == sorted(
        [
            *((key, "10", 4) for key in ("9", "10", "3", "4")),
            *((k, k, 1) for k in "5678"),
        ]
    )


def test_recurrence_counts_only_within_thirty_days_after_closing(spark):
    gaps = {
        "At Closing": 0,
        "Just After": 1,
        "Last Moment": 720 * 3600,
        "Too Late": 720 * 3600 + 1,
    }
    closures = [request(0, problem=name) for name in gaps]
    reports = [
        request(0, time_after_creation(hours=1, seconds=gap), hours=None, problem=name)
        for name, gap in gaps.items()
    ]
    requests = cleaned_requests(spark, numbered(closures + reports))
    lots = cleaned_lots(spark, [lot(LOT_A)])
    actual = collect_sorted_tuples(
        resolution.compute_recurrence_after_closing(requests, lots),
        "complaint_type",
        "recurred",
    )
    assert dict(actual) == {
        "At Closing": 0,
        "Just After": 1,
        "Last Moment": 1,
        "Too Late": 0,
    }


def test_backlog_carries_forward_through_months_without_activity(spark):
    requests = cleaned_requests(
        spark, [request(1, hours=24 * 60), request(2, hours=None), request(3, hours=0)]
    )
    assert collect_sorted_tuples(
        resolution.compute_backlog(requests, datetime(2021, 6, 15)).drop("agency")
    ) == [
        (date(2021, 3, 1), 2, 0, 2),
        (date(2021, 4, 1), 0, 0, 2),
        (date(2021, 5, 1), 0, 1, 1),
        (date(2021, 6, 1), 0, 0, 1),
    ]


def test_on_time_rates_count_open_requests_as_late_and_exclude_those_not_yet_due(spark):
    raw = [
        request(1, hours=24),
        request(2, hours=25),
        request(3, hours=None),
        request(4, time_after_creation(days=6)),
    ]
    rates = resolution.compute_on_time_resolution_rates(
        cleaned_requests(spark, raw), time_after_creation(days=7)
    )
    assert collect_sorted_tuples(
        rates, "target_days", "requests_due", "resolved_in_time"
    ) == [(1, 4, 2), (7, 3, 2)]


def test_surge_requires_a_baseline_and_volume_well_above_it(spark):
    daily_counts = {0: 20, 2: 4, 3: 4, 4: 12, 5: 23, 20: 9, 30: 10}
    raw = numbered(
        request(0, time_after_creation(days=day))
        for day, count in daily_counts.items()
        for _ in range(count)
    )
    surges = demand.detect_surges(cleaned_requests(spark, raw), baseline_days=2)
    assert collect_sorted_tuples(surges, "requests", "usual_requests") == [
        (10, 0.0),
        (12, 4.0),
    ]


def test_dense_cells_connect_diagonally_but_not_through_sparse_cells(spark):
    cell_counts = {(1, -1): 2, (2, -2): 2, (3, -1): 2, (3, 0): 1, (3, 1): 2}
    raw = [
        request(0, latitude=str(row + 0.5), longitude=str(column + 0.5))
        for (row, column), count in cell_counts.items()
        for _ in range(count)
    ]
    regions = hotspots.find_hotspot_regions(
        cleaned_requests(spark, numbered(raw)), cells_per_degree=1
    )
    assert collect_sorted_tuples(
        regions, "region_row", "region_col", "region_cells"
    ) == [*[(1, -1, 3)] * 3, (3, 1, 1)]


def test_categories_merge_only_for_spelling_variants_and_renames(spark):
    def make_monthly_requests(
        agency: str, agency_name: str, years: range
    ) -> list[dict]:
        months = [datetime(year, month, 1) for year in years for month in range(1, 13)]
        return [
            request(0, month, agency=agency, agency_name=agency_name, problem=None)
            for month in months
        ]

    spellings = [
        "Idle-Car",
        "Idle-Car",
        "idle  cars",
        "Café Noise",
        "Cafe Noise",
        "Cafe Noise",
        "Car Noise",
        "?",
        "!",
    ]
    raw = [
        *make_monthly_requests("OLD", "Trading Desk", range(2020, 2022)),
        *make_monthly_requests("NEW", "Trading Desk", range(2022, 2023)),
        *make_monthly_requests("NORTH", "Parks", range(2020, 2023)),
        *make_monthly_requests("SOUTH", "Parks", range(2021, 2023)),
        *(request(0, problem=name, agency=None) for name in spellings),
    ]
    requests = cleaned_requests(spark, numbered(raw))
    merges = categories.propose_merges(requests)
    assert collect_sorted_tuples(
        merges.dropna(), "value", "canonical_value", "reason", "merged_requests"
    ) == [
        ("Café Noise", "Cafe Noise", "spelling", 3),
        ("Idle  Cars", "Idle-car", "spelling", 3),
        ("OLD", "NEW", "renamed", 36),
    ]
    agency_counts = Counter(
        collect_sorted_tuples(categories.apply_merges(requests, merges), "agency")
    )
    assert agency_counts == {
        ("NEW",): 36,
        ("NORTH",): 36,
        ("SOUTH",): 24,
        (None,): len(spellings),
    }


@pytest.mark.parametrize("tables", ["city_data", "odd_data"])
def test_merged_categories_account_for_every_request(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    merges = collect_records(merge_equivalent_categories(spark, data_dir))
    requests = collect_records(
        load_usable_requests(spark, data_dir).select("complaint_type", "agency")
    )
    counts = Counter(
        item for row in requests for item in row.items() if item[1] is not None
    )
    assert {
        (row["column_name"], row["value"]): row["requests"] for row in merges
    } == counts
    assert (
        sum(row["merged_requests"] for row in merges if row["reason"] is None)
        == counts.total()
    )


@pytest.mark.parametrize("tables", ["city_data", "odd_data"])
def test_approximate_property_counts_are_within_five_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    results = approx_demand_rollup(spark, data_dir), run_sql(
        load_sql("exact_demand_rollup"), data_dir
    )
    estimated, exact = (
        {tuple(area): n for *area, n in map(dict.values, collect_records(result))}
        for result in results
    )
    assert estimated == pytest.approx(exact, rel=0.05, abs=2)


def test_address_matching_agrees_with_known_lot_keys(spark, city_data):
    requests_with_bbl = load_usable_requests(spark, city_data).filter(
        F.isnotnull("bbl")
    )
    matches = collect_sorted_tuples(
        addresses.match_lots_by_address(
            requests_with_bbl, load_usable_lots(spark, city_data)
        ),
        "bbl",
        "suggested_bbl",
    )
    assert (
        sum(known == suggested for known, suggested in matches)
        > 0.95 * len(matches)
        > 1000
    )


def test_ambiguous_address_suggests_no_lot(spark):
    lot_addresses = {LOT_A: "1 Elm St", LOT_B: "2 ELM ST", LOT_C: "2  elm st"}
    lots = cleaned_lots(
        spark,
        [
            lot(key, address=address, postcode="10451")
            for key, address in lot_addresses.items()
        ],
    )
    requests = cleaned_requests(
        spark, [request(n, bbl="?", incident_address=f"{n} ELM ST ") for n in (1, 2)]
    )
    assert collect_sorted_tuples(addresses.suggest_missing_lots(requests, lots)) == [
        ("1", "invalid", "1 ELM ST, 10451", LOT_A)
    ]


def test_seeded_sample_is_deterministic_and_has_expected_size(spark, city_data):
    population = Counter(
        collect_sorted_tuples(sample_seeded(spark, city_data, fraction=1.0))
    )
    sample = Counter(collect_sorted_tuples(sample_seeded(spark, city_data)))
    assert sample <= population
    assert (
        abs(sample.total() - population.total() / 100) <= sqrt(population.total()) / 2
    )
    assert sample == Counter(collect_sorted_tuples(sample_seeded(spark, city_data)))
    assert sample != Counter(
        collect_sorted_tuples(sample_seeded(spark, city_data, seed=8))
    )
    assert sample_seeded(spark, city_data, limit=5).count() == 5
