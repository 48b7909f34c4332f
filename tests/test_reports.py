"""Test report tie-breaking, null handling, limits and rounding on hand-built Gold tables."""

from civicmill.cleaning.vocabulary import LAND_USE_NAMES
from civicmill.plans import reports
from tests.building import make_dataframe
from tests.comparing import collect_sorted_tuples

HOMES = LAND_USE_NAMES["1"]
SHOPS = LAND_USE_NAMES["5"]

DEMAND_SCHEMA = "borough string, community_board string, total_requests long"
DEMAND_ROWS = [
    ("B", "01", 3),
    ("B", "01", 2),
    ("A", "02", 5),
    (None, "01", 5),
    ("C", None, 9),
    ("D", "03", 1),
]

DURATION_SCHEMA = """agency string, complaint_type string, enough_data boolean, median_hours double, cv_hours double,
    closed_with_valid_time long, p90_hours double, pct_unresolved double, avg_hours double, stddev_hours double"""
DURATION_ROWS = [
    (*fields, 30, 9.0, 1.5, 4.0, 2.0)
    for fields in [
        ("few", "x", False, 99.0, 9.0),
        ("b", "x", True, 7.0, None),
        (None, "x", True, 7.0, 2.0),
        ("a", "y", True, 7.0, 2.0),
        ("a", None, True, 7.0, 0.5),
        ("z", "z", True, 8.0, 0.5),
    ]
]

REPEAT_PROBLEM_SCHEMA = "bbl string, complaint_type string, request_count long"
REPEAT_PROBLEM_ROWS = [
    ("2", "Noise", 5),
    ("1", "Noise", 5),
    ("1", "Heat", 5),
    ("3", "Heat", 3),
    ("3", "Rats", 40),
]

PEER_COMPARISON_SCHEMA = """bbl string, peer_land_use string, is_unusually_high boolean, activity_ratio double, peer_borough string,
    unit_band string, total_requests long, peer_median_requests long, peer_percentile double"""
PEER_COMPARISON_ROWS = [
    (*fields, "BRONX", "1-2", 8, 2, 99.0)
    for fields in [
        ("4", "1", True, 4.0),
        ("3", "UNKNOWN", True, 4.0),
        ("2", "5", True, 3.0),
        ("1", "1", True, 6.0),
    ]
    + [("5", "5", False, 50.0), ("6", "5", False, None)]
]


def test_borough_demand_sums_months_and_sorts_nulls_last_on_ties(spark):
    ranked = reports.borough_demand(make_dataframe(spark, DEMAND_SCHEMA, DEMAND_ROWS))
    assert collect_sorted_tuples(ranked) == [
        (1, "C", 9),
        (2, "A", 5),
        (3, "B", 5),
        (4, None, 5),
        (5, "D", 1),
    ]


def test_top_boards_excludes_null_boards_and_groups_by_borough(spark):
    ranked = reports.top_boards(
        make_dataframe(spark, DEMAND_SCHEMA, DEMAND_ROWS), limit=3
    )
    assert collect_sorted_tuples(ranked) == [
        (1, "01", "B", 5),
        (2, "01", None, 5),
        (3, "02", "A", 5),
    ]


def test_top_complaints_keeps_top_three_ranks(spark):
    schema = """borough string, rank_in_borough int, complaint_type string, total_requests long,
        share_of_borough_pct double"""
    rows = [
        (None, 1, "Heat", 2, 100.0),
        ("A", 3, "Noise", 1, 12.5),
        ("A", 4, "Rats", 1, 12.5),
    ]
    assert (
        collect_sorted_tuples(
            reports.top_complaints(make_dataframe(spark, schema, rows))
        )
        == rows[:2]
    )


def test_slowest_excludes_groups_with_insufficient_data(spark):
    ranked = collect_sorted_tuples(
        reports.slowest(make_dataframe(spark, DURATION_SCHEMA, DURATION_ROWS), limit=4)
    )
    assert [row[:3] for row in ranked] == [
        (1, "z", "z"),
        (2, "a", "y"),
        (3, "a", None),
        (4, "b", "x"),
    ]
    assert ranked[0][3:] == (30, 8.0, 9.0, 1.5)


def test_null_coefficient_of_variation_ranks_last(spark):
    ranked = collect_sorted_tuples(
        reports.most_inconsistent(
            make_dataframe(spark, DURATION_SCHEMA, DURATION_ROWS)
        ),
        "place",
        "agency",
        "cv_hours",
    )
    assert ranked == [
        (1, "a", 2.0),
        (2, None, 2.0),
        (3, "a", 0.5),
        (4, "z", 0.5),
        (5, "b", None),
    ]


def test_borough_resolution_weights_months_equally_and_rounds_half_up(spark):
    rows = [
        ("A", True, 1.0, 0.5),
        ("A", True, 1.1, 0.51),
        ("A", False, 90.0, 9.0),
        (None, True, 1.1, None),
        ("B", False, 5.0, 1.0),
    ]
    monthly_stats = make_dataframe(
        spark,
        "borough string, enough_data boolean, median_hours double, cv_hours double",
        rows,
    )
    assert collect_sorted_tuples(reports.borough_resolution(monthly_stats)) == [
        (1, "A", 1.1, 0.51),
        (2, None, 1.1, None),
    ]


def test_repeat_rate_counts_distinct_properties(spark):
    problems = make_dataframe(spark, REPEAT_PROBLEM_SCHEMA, REPEAT_PROBLEM_ROWS)
    profiles = spark.range(48).selectExpr("CAST(id AS STRING) AS bbl")
    assert collect_sorted_tuples(reports.repeat_rate(problems, profiles)) == [
        (3, 48, 6.3)
    ]
    assert collect_sorted_tuples(reports.repeat_rate(problems, profiles.limit(0))) == [
        (0, 0, None)
    ]


def test_top_repeat_properties_includes_land_use_name(spark):
    schema = """bbl string, land_use string, repeated_requests long, borough string, residential_units long,
        repeated_problem_types long, top_repeated_type string, repeat_share double"""
    rows = [
        (*fields, "BRONX", 2, 1, "Heat", 50.0)
        for fields in [("3", "1", 7), ("2", None, 7), ("1", "1", 3)]
    ]
    ranked = reports.top_repeat_properties(make_dataframe(spark, schema, rows), limit=2)
    assert collect_sorted_tuples(ranked) == [
        (1, "2", "BRONX", None, 2, 1, 7, "Heat", 50.0),
        (2, "3", "BRONX", HOMES, 2, 1, 7, "Heat", 50.0),
    ]


def test_repeat_types_rank_by_property_count_and_pairs_by_request_count(spark):
    problems = make_dataframe(spark, REPEAT_PROBLEM_SCHEMA, REPEAT_PROBLEM_ROWS)
    assert collect_sorted_tuples(reports.top_repeat_types(problems, limit=2)) == [
        (1, "Heat", 2),
        (2, "Noise", 2),
    ]
    assert collect_sorted_tuples(reports.top_repeat_pairs(problems, limit=3)) == [
        (1, "3", "Rats", 40),
        (2, "1", "Heat", 5),
        (3, "1", "Noise", 5),
    ]


def test_busiest_properties_returns_top_ten_and_breaks_ties_by_bbl(spark):
    profiles = make_dataframe(
        spark,
        "bbl string, total_requests long",
        [("z", 9), *((bbl, 1) for bbl in "kjihgfedcba")],
    )
    assert collect_sorted_tuples(
        reports.busiest_properties(profiles), "place", "bbl"
    ) == list(enumerate("zabcdefghi", 1))


def test_outlier_rate(spark):
    assert collect_sorted_tuples(
        reports.outlier_rate(
            make_dataframe(spark, PEER_COMPARISON_SCHEMA, PEER_COMPARISON_ROWS)
        )
    ) == [(4, 6, 66.67)]
    assert collect_sorted_tuples(
        reports.outlier_rate(make_dataframe(spark, PEER_COMPARISON_SCHEMA, []))
    ) == [(0, 0, None)]


def test_only_flagged_properties_are_outliers(spark):
    peer_comparison = make_dataframe(
        spark, PEER_COMPARISON_SCHEMA, PEER_COMPARISON_ROWS
    )
    ranked = collect_sorted_tuples(
        reports.top_outliers(peer_comparison, limit=3), "place", "bbl", "land_use_name"
    )
    assert ranked == [(1, "1", HOMES), (2, "3", None), (3, "4", HOMES)]
    assert collect_sorted_tuples(reports.outliers_by_land_use(peer_comparison)) == [
        (1, HOMES, 2),
        (2, SHOPS, 1),
        (3, None, 1),
    ]


def test_top_variety_excludes_small_groups_and_sorts_codes_lexicographically(spark):
    schema = """land_use string, building_class string, enough_properties boolean, avg_types_per_property double,
        properties long, avg_agencies_per_property double, distinct_complaint_types long"""
    property_groups = [
        ("1", "A", False, 9.0),
        (None, "A", True, 2.0),
        ("2", None, True, 2.0),
        ("2", "B", True, 2.0),
        ("10", "C", True, 2.0),
    ]
    property_groups += [("5", f"K{i}", True, 1.0) for i in range(20)]
    variety = make_dataframe(
        spark, schema, [(*group, 30, 1.0, 4) for group in property_groups]
    )
    ranked = collect_sorted_tuples(
        reports.top_variety(variety), "place", "land_use", "building_class"
    )
    assert len(ranked) == 15
    assert ranked[:4] == [(1, "10", "C"), (2, "2", "B"), (3, "2", None), (4, None, "A")]
