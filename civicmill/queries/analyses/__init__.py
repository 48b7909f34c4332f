"""Analyses and models beyond the Gold tables."""

from pyspark.sql import DataFrame, SparkSession

from civicmill.jobs.analyses import ANALYSES, AnalysisInputs
from civicmill.queries.shared import load_usable_lots, load_usable_requests
from civicmill.settings import SNAPSHOT_AS_OF


def due_date_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize due date compliance and overdue requests by agency and complaint type."""
    return _run_on_raw_tables(spark, data_dir, "due_date_compliance")


def resolution_within_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of requests resolved within 1, 7 and 30 days, by agency and complaint type."""
    return _run_on_raw_tables(spark, data_dir, "resolution_within_targets")


def resolution_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize closure frequency and resolution time by agency and standard resolution description."""
    return _run_on_raw_tables(spark, data_dir, "resolution_outcomes")


def resolution_adjusted_for_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each community board's resolution time with the citywide baseline, adjusted for request mix."""
    return _run_on_raw_tables(spark, data_dir, "resolution_adjusted_for_mix")


def backlog_by_agency_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests opened, resolved and still open at month end, by agency and month."""
    return _run_on_raw_tables(spark, data_dir, "backlog_by_agency_month")


def recurrence_after_closing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often a closed problem is reported again at the same property within 30 days."""
    return _run_on_raw_tables(spark, data_dir, "recurrence_after_closing")


def demand_trend_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly demand year over year for each ZIP code, with a rolling 12-month total."""
    return _run_on_raw_tables(spark, data_dir, "demand_trend_by_zip")


def demand_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect daily demand spikes by borough and complaint type, relative to the preceding four weeks."""
    return _run_on_raw_tables(spark, data_dir, "demand_surges")


def approx_demand_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up request counts and approximate distinct property counts by board, borough and city."""
    return _run_on_raw_tables(spark, data_dir, "approx_demand_rollup")


def complaint_rates_by_building_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute request rates per residential unit and per floor area, by land use and decade built."""
    return _run_on_raw_tables(spark, data_dir, "complaint_rates_by_building_age")


def demand_hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group high-demand grid cells into contiguous regions."""
    return _run_on_raw_tables(spark, data_dir, "demand_hotspot_regions")


def link_reports_into_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each request to an incident by grouping successive reports of the same type and lot or street."""
    return _run_on_raw_tables(spark, data_dir, "link_reports_into_incidents")


def merge_equivalent_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each complaint type and agency code to its canonical value, with the merged count."""
    return _run_on_raw_tables(spark, data_dir, "merge_equivalent_categories")


def merged_repeat_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find repeat problems after merging spelling variants of each complaint type."""
    return _run_on_raw_tables(spark, data_dir, "merged_repeat_problems")


def suggest_missing_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a lot by unique address match for requests without a usable lot key."""
    return _run_on_raw_tables(spark, data_dir, "suggest_missing_lots")


def forecast_monthly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast monthly request counts by borough and complaint type for the holdout year."""
    return _run_on_raw_tables(spark, data_dir, "forecast_monthly_demand")


def predict_resolution_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the resolution time of each recent request, with the actual value where available."""
    return _run_on_raw_tables(spark, data_dir, "predict_resolution_hours")


def predict_repeat_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each property's risk of a repeat problem in the holdout year, with the actual outcome."""
    return _run_on_raw_tables(spark, data_dir, "predict_repeat_properties")


def cluster_property_needs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster properties into six segments by the distribution of their requests across agencies."""
    return _run_on_raw_tables(spark, data_dir, "cluster_property_needs")


def _run_on_raw_tables(spark: SparkSession, data_dir: str, analysis: str) -> DataFrame:
    return ANALYSES[analysis](
        AnalysisInputs(
            load_usable_requests(spark, data_dir),
            load_usable_lots(spark, data_dir),
            SNAPSHOT_AS_OF,
        )
    )
