"""Queries that compute each Gold table independently."""

from pyspark.sql import DataFrame, SparkSession

from civicmill.plans import demand, peers, properties, resolution
from civicmill.queries.shared import (
    combine_problems_and_activity,
    load_usable_lots,
    load_usable_requests,
)
from civicmill.sources.scratch import store


def demand_by_area_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests, complaint types and properties by borough, community board and month."""
    return demand.aggregate_by_area_month(load_usable_requests(spark, data_dir))


def demand_by_complaint_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank complaint types within each borough, with their share of its requests."""
    return demand.aggregate_by_complaint_borough(load_usable_requests(spark, data_dir))


def resolution_by_agency_complaint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate resolution times and the unresolved share by agency and complaint type."""
    return resolution.aggregate_by_agency_complaint(
        load_usable_requests(spark, data_dir)
    )


def resolution_by_borough_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate resolution times and the unresolved share by borough and month."""
    return resolution.aggregate_by_borough_month(load_usable_requests(spark, data_dir))


def property_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each property's request history and lot attributes."""
    return properties.build_profile(
        load_usable_requests(spark, data_dir), load_usable_lots(spark, data_dir)
    )


def property_repeat_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find complaint types reported repeatedly at the same property across multiple months."""
    problems = properties.find_repeat_problems(load_usable_requests(spark, data_dir))
    return properties.filter_to_usable_lots(problems, load_usable_lots(spark, data_dir))


def property_repeat_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each property's repeat problems, including the top one and their share of its requests."""
    return combine_problems_and_activity(spark, data_dir, properties.repeat_summary)


def peer_group_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute baseline activity statistics for each property peer group."""
    return peers.compute_group_statistics(_load_property_activity(spark, data_dir))


def property_peer_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each property with its peer group and flag high-activity outliers."""
    return peers.compare_to_peers(
        store(_load_property_activity(spark, data_dir), "activity")
    )


def property_type_variety(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute complaint variety for each property type, both per property and overall."""
    return properties.compute_type_variety(
        load_usable_requests(spark, data_dir), load_usable_lots(spark, data_dir)
    )


def _load_property_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return properties.compute_activity(
        load_usable_requests(spark, data_dir), load_usable_lots(spark, data_dir)
    )
