"""Ranking and rate reports. Each computes its underlying Gold table on demand."""

from pyspark.sql import DataFrame, SparkSession

from civicmill.plans import reports
from civicmill.queries import gold
from civicmill.queries.shared import combine_problems_and_activity


def report_borough_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank boroughs by request count."""
    return reports.borough_demand(gold.demand_by_area_month(spark, data_dir))


def report_top_boards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten community boards by request count."""
    return reports.top_boards(gold.demand_by_area_month(spark, data_dir))


def report_top_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three complaint types in each borough."""
    return reports.top_complaints(gold.demand_by_complaint_borough(spark, data_dir))


def report_slowest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten (agency, complaint type) pairs with the longest resolution times."""
    return reports.slowest(gold.resolution_by_agency_complaint(spark, data_dir))


def report_most_inconsistent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten (agency, complaint type) pairs with the most variable resolution times."""
    return reports.most_inconsistent(
        gold.resolution_by_agency_complaint(spark, data_dir)
    )


def report_borough_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank boroughs by typical monthly resolution time and report its variability."""
    return reports.borough_resolution(gold.resolution_by_borough_month(spark, data_dir))


def report_repeat_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of properties with a repeat problem."""
    return combine_problems_and_activity(spark, data_dir, reports.repeat_rate)


def report_top_repeat_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten properties by number of requests about repeat problems."""
    return reports.top_repeat_properties(gold.property_repeat_summary(spark, data_dir))


def report_top_repeat_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten complaint types that recur at the most properties."""
    return reports.top_repeat_types(gold.property_repeat_problems(spark, data_dir))


def report_top_repeat_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten recurring (property, complaint type) pairs by request count."""
    return reports.top_repeat_pairs(gold.property_repeat_problems(spark, data_dir))


def report_busiest_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten properties by request count."""
    return reports.busiest_properties(gold.property_profile(spark, data_dir))


def report_outlier_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of properties that are high-activity outliers in their peer group."""
    return reports.outlier_rate(gold.property_peer_comparison(spark, data_dir))


def report_top_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten outlier properties furthest above their peer group median."""
    return reports.top_outliers(gold.property_peer_comparison(spark, data_dir))


def report_outliers_by_land_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize high-activity outlier properties by land use."""
    return reports.outliers_by_land_use(gold.property_peer_comparison(spark, data_dir))


def report_top_variety(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top fifteen property types by complaint variety per property."""
    return reports.top_variety(gold.property_type_variety(spark, data_dir))
