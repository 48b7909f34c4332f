"""Rankings and rates over the Gold tables. Each DataFrame parameter is named after the Gold table it expects."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicmill.cleaning.lots import land_use_name
from civicmill.cleaning.vocabulary import LAND_USE_NAMES
from civicmill.functions.numbers import to_hundredths, percentage, rounded_ratio
from civicmill.operators.columns import alias_columns, union_with_label
from civicmill.operators.gates import count_where
from civicmill.operators.ranking import (
    desc_nulls_last_order,
    add_row_numbers,
    get_top_n,
)


def borough_demand(demand_by_area_month: DataFrame) -> DataFrame:
    """Rank all boroughs by request count."""
    totals = demand_by_area_month.groupBy("borough").agg(
        F.sum("total_requests").alias("requests")
    )
    return add_row_numbers(totals, desc_nulls_last_order("requests", "borough"))


def top_boards(demand_by_area_month: DataFrame, limit: int = 10) -> DataFrame:
    """Return the community boards with the most requests, counted separately per reported borough."""
    totals = (
        demand_by_area_month.filter(F.isnotnull("community_board"))
        .groupBy("community_board", "borough")
        .agg(F.sum("total_requests").alias("requests"))
    )
    return get_top_n(
        totals, limit, desc_nulls_last_order("requests", "community_board", "borough")
    )


def top_complaints(demand_by_complaint_borough: DataFrame, limit: int = 3) -> DataFrame:
    """Return the most common complaint types in each borough."""
    return demand_by_complaint_borough.filter(F.col("rank_in_borough") <= limit).select(
        "borough",
        "rank_in_borough",
        "complaint_type",
        "total_requests",
        "share_of_borough_pct",
    )


def slowest(resolution_by_agency_complaint: DataFrame, limit: int = 10) -> DataFrame:
    """Return the (agency, complaint type) pairs with the longest median resolution time."""
    eligible = resolution_by_agency_complaint.filter("enough_data").select(
        "agency",
        "complaint_type",
        "closed_with_valid_time",
        "median_hours",
        "p90_hours",
        "pct_unresolved",
    )
    return get_top_n(
        eligible,
        limit,
        desc_nulls_last_order("median_hours", "agency", "complaint_type"),
    )


def most_inconsistent(
    resolution_by_agency_complaint: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the (agency, complaint type) pairs whose resolution times have the highest coefficient of variation."""
    eligible = resolution_by_agency_complaint.filter("enough_data").select(
        "agency",
        "complaint_type",
        "closed_with_valid_time",
        "avg_hours",
        "stddev_hours",
        "cv_hours",
    )
    return get_top_n(
        eligible, limit, desc_nulls_last_order("cv_hours", "agency", "complaint_type")
    )


def borough_resolution(resolution_by_borough_month: DataFrame) -> DataFrame:
    """Rank boroughs by average monthly median resolution time. Months with enough data are weighted equally."""

    def rounded_mean(column: str, places: int) -> Column:
        return rounded_ratio(
            F.sum(to_hundredths(column)), F.count(column) * 100, places
        )

    means = (
        resolution_by_borough_month.filter("enough_data")
        .groupBy("borough")
        .agg(
            *alias_columns(
                avg_monthly_median_hours=rounded_mean("median_hours", places=1),
                avg_monthly_cv=rounded_mean("cv_hours", places=2),
            )
        )
    )
    return add_row_numbers(
        means, desc_nulls_last_order("avg_monthly_median_hours", "borough")
    )


def repeat_rate(
    property_repeat_problems: DataFrame, property_profile: DataFrame
) -> DataFrame:
    """Return one row with the percentage of properties that have a repeated problem."""
    properties = property_profile.join(
        property_repeat_problems.groupBy("bbl").count(), "bbl", "left"
    )
    counts = count_where(
        properties, repeat_properties=F.isnotnull("count"), properties=F.lit(True)
    )
    return counts.withColumn(
        "repeat_pct", percentage("repeat_properties", "properties", places=1)
    )


def top_repeat_properties(
    property_repeat_summary: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the properties with the most requests about repeated problems."""
    properties = property_repeat_summary.select(
        "bbl",
        "borough",
        land_use_name("land_use").alias("land_use_name"),
        "residential_units",
        "repeated_problem_types",
        "repeated_requests",
        "top_repeated_type",
        "repeat_share",
    )
    return get_top_n(
        properties, limit, desc_nulls_last_order("repeated_requests", "bbl")
    )


def top_repeat_types(property_repeat_problems: DataFrame, limit: int = 10) -> DataFrame:
    """Return the complaint types that repeat at the most properties."""
    counts = property_repeat_problems.groupBy("complaint_type").agg(
        F.count("*").alias("properties")
    )
    return get_top_n(
        counts, limit, desc_nulls_last_order("properties", "complaint_type")
    )


def top_repeat_pairs(property_repeat_problems: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most frequently reported (property, complaint type) pairs."""
    return get_top_n(
        property_repeat_problems,
        limit,
        desc_nulls_last_order("request_count", "bbl", "complaint_type"),
    )


def busiest_properties(property_profile: DataFrame, limit: int = 10) -> DataFrame:
    """Return the properties with the most requests."""
    return get_top_n(
        property_profile, limit, desc_nulls_last_order("total_requests", "bbl")
    )


def outlier_rate(property_peer_comparison: DataFrame) -> DataFrame:
    """Return one row with the percentage of properties flagged as outliers in their peer group."""
    is_outlier = F.col("is_unusually_high")
    counts = count_where(
        property_peer_comparison, flagged_properties=is_outlier, properties=F.lit(True)
    )
    return counts.withColumn(
        "flagged_pct", percentage("flagged_properties", "properties")
    )


def top_outliers(property_peer_comparison: DataFrame, limit: int = 10) -> DataFrame:
    """Return the outlier properties with the most requests relative to their peer group median."""
    outliers = _select_outliers(property_peer_comparison).select(
        "bbl",
        "peer_borough",
        "land_use_name",
        "unit_band",
        "total_requests",
        "peer_median_requests",
        "activity_ratio",
        "peer_percentile",
    )
    return get_top_n(outliers, limit, desc_nulls_last_order("activity_ratio", "bbl"))


def outliers_by_land_use(property_peer_comparison: DataFrame) -> DataFrame:
    """Rank land uses, including unknown, by their number of outlier properties."""
    counts = (
        _select_outliers(property_peer_comparison)
        .groupBy("land_use_name")
        .agg(F.count("*").alias("flagged_properties"))
    )
    return get_top_n(
        counts,
        len(LAND_USE_NAMES) + 1,
        desc_nulls_last_order("flagged_properties", "land_use_name"),
    )


def top_variety(property_type_variety: DataFrame, limit: int = 15) -> DataFrame:
    """Return the property types with the most complaint types per property."""
    eligible = property_type_variety.filter("enough_properties").select(
        "land_use",
        land_use_name("land_use").alias("land_use_name"),
        "building_class",
        "properties",
        "avg_types_per_property",
        "avg_agencies_per_property",
        "distinct_complaint_types",
    )
    return get_top_n(
        eligible,
        limit,
        desc_nulls_last_order("avg_types_per_property", "land_use", "building_class"),
    )


REPORTS = {
    report.__name__: report
    for report in (
        borough_demand,
        top_boards,
        top_complaints,
        slowest,
        most_inconsistent,
        borough_resolution,
        repeat_rate,
        top_repeat_properties,
        top_repeat_types,
        top_repeat_pairs,
        busiest_properties,
        outlier_rate,
        top_outliers,
        outliers_by_land_use,
        top_variety,
    )
}


def build_headline_rankings(gold_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Combine the headline rankings for the five analysis questions into one table.

    1: where demand concentrates; 2: what is slowest to resolve; 3: which problems repeat; 4: which
    land uses have unusually active properties; 5: which property types have the most varied complaints.
    """

    def to_common_schema(
        ranking: DataFrame,
        subject_col: str,
        qualifier_col: str | None,
        measure_col: str,
    ) -> DataFrame:
        qualifier = (
            F.col(qualifier_col) if qualifier_col else F.lit(None).cast("string")
        )
        columns = alias_columns(
            subject=F.col(subject_col),
            qualifier=qualifier,
            measure=F.col(measure_col).cast("double"),
        )
        return ranking.select("place", *columns)

    rankings = [
        to_common_schema(
            top_boards(gold_tables["demand_by_area_month"]),
            "community_board",
            "borough",
            "requests",
        ),
        to_common_schema(
            slowest(gold_tables["resolution_by_agency_complaint"]),
            "agency",
            "complaint_type",
            "median_hours",
        ),
        to_common_schema(
            top_repeat_types(gold_tables["property_repeat_problems"]),
            "complaint_type",
            None,
            "properties",
        ),
        to_common_schema(
            outliers_by_land_use(gold_tables["property_peer_comparison"]),
            "land_use_name",
            None,
            "flagged_properties",
        ),
        to_common_schema(
            top_variety(gold_tables["property_type_variety"]),
            "building_class",
            "land_use_name",
            "avg_types_per_property",
        ),
    ]
    return union_with_label("question", dict(enumerate(rankings, start=1)))


def _select_outliers(property_peer_comparison: DataFrame) -> DataFrame:
    outliers = property_peer_comparison.filter("is_unusually_high")
    return outliers.withColumn("land_use_name", land_use_name("peer_land_use"))
