"""Profiling and sampling queries for exploring source data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicmill.cleaning.request_fields import parse_lot_key
from civicmill.operators.columns import evaluate_once, union_with_label
from civicmill.operators.frequent import find_heavy_hitters
from civicmill.operators.sampling import sample_at_random
from civicmill.plans import profiles, quality
from civicmill.plans.gold import BASE_LOT_ATTRIBUTES, select_gold_base
from civicmill.queries.shared import compute_silver_requests
from civicmill.sources.raw import read_lots, read_requests


def profile_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row summary of the raw requests."""
    return profiles.summarize_requests(read_requests(spark, data_dir))


def profile_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row summary of the raw lots."""
    return profiles.summarize_lots(read_lots(spark, data_dir))


def profile_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, empty strings and N/A placeholders in every column of both raw tables."""
    requests = read_requests(spark, data_dir)
    lots = read_lots(spark, data_dir)
    return _union_requests_and_lots(
        profiles.measure_completeness(requests), profiles.measure_completeness(lots)
    )


def profile_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent values of each categorical column, with their share of all rows."""
    return _union_requests_and_lots(
        profiles.get_top_categories(
            read_requests(spark, data_dir), profiles.REQUEST_CATEGORY_LIMITS
        ),
        profiles.get_top_categories(
            read_lots(spark, data_dir), profiles.LOT_CATEGORY_LIMITS
        ),
    )


def profile_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw keys, community boards, ZIP codes and numeric values by format class."""
    requests = read_requests(spark, data_dir)
    lots = read_lots(spark, data_dir)
    return _union_requests_and_lots(
        profiles.count_request_formats(requests), profiles.count_lot_formats(lots)
    )


def profile_key_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw lot keys by validity and length on both sides of the join."""
    return _union_requests_and_lots(
        profiles.count_key_lengths(read_requests(spark, data_dir)),
        profiles.count_key_lengths(read_lots(spark, data_dir)),
    )


def profile_invalid_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent invalid values for each format rule."""
    return profiles.get_top_invalid_values(
        read_requests(spark, data_dir), read_lots(spark, data_dir)
    )


def profile_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate request IDs and lot keys."""
    return _union_requests_and_lots(
        profiles.find_duplicate_keys(read_requests(spark, data_dir), "unique_key"),
        profiles.find_duplicate_keys(read_lots(spark, data_dir), "bbl"),
    )


def profile_cleaning_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the complaint type, detail and agency values that cleaning changes or leaves null."""
    return quality.measure_cleaning_impact(read_requests(spark, data_dir))


def profile_cleaning_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw and cleaned values for the five most common changes to each request field."""
    return quality.cleaning_examples(read_requests(spark, data_dir))


def profile_drilldown(
    spark: SparkSession, data_dir: str, ids: Sequence[str] | None = None
) -> DataFrame:
    """Return the raw requests matching ``ids`` or, by default, those with a suspicious value or failed rule."""
    requests = read_requests(spark, data_dir).select(
        "unique_key",
        "created_date",
        "agency",
        "problem",
        "problem_detail",
        "status",
        "address_type",
        "incident_address",
        "incident_zip",
        "borough",
        "community_board",
        "bbl",
    )
    if ids is None:
        return profiles.find_suspicious_requests(requests)
    return profiles.get_requests_by_id(requests, ids).select(
        F.lit("requested_id").alias("finding"), "*"
    )


def profile_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each raw date column's range and its missing, unparseable and too-early values."""
    return profiles.summarize_date_ranges(read_requests(spark, data_dir))


def profile_status_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests with a creation, due or closing date, by raw status."""
    return profiles.count_dates_by_status(read_requests(spark, data_dir))


def profile_extreme_close_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw requests with the ten earliest and ten latest closing dates."""
    return profiles.find_extreme_close_dates(read_requests(spark, data_dir))


def profile_largest_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten raw lots by building area."""
    return profiles.get_largest_lots(read_lots(spark, data_dir))


def profile_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the nulls, zeros, range and very large values of each lot measure."""
    return profiles.summarize_measure_ranges(read_lots(spark, data_dir))


def profile_year_built(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lots by construction year."""
    return profiles.count_by_construction_year(read_lots(spark, data_dir))


def profile_cross_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lots that fail cross-field consistency checks."""
    return profiles.find_inconsistent_lots(read_lots(spark, data_dir))


def heavy_lot_keys(spark: SparkSession, data_dir: str, one_in: int = 1000) -> DataFrame:
    """Find heavy hitters among the raw requests' valid lot keys, to detect skew and outlier properties early."""
    keys = (
        read_requests(spark, data_dir)
        .select(evaluate_once(parse_lot_key("bbl")).alias("bbl"))
        .dropna()
    )
    return find_heavy_hitters(keys, "bbl", one_in).withColumnRenamed(
        "count", "approx_requests"
    )


def sample_by_hash(
    spark: SparkSession, data_dir: str, percent: int | None = 1
) -> DataFrame:
    """Return a deterministic development sample of the Silver columns used by Gold; None keeps all rows."""
    return select_gold_base(
        compute_silver_requests(
            spark, data_dir, *BASE_LOT_ATTRIBUTES, sample_percent=percent
        )
    )


def sample_seeded(
    spark: SparkSession,
    data_dir: str,
    fraction: float = 0.01,
    seed: int = 7,
    limit: int | None = None,
) -> DataFrame:
    """Return a seeded random sample of the raw requests, including invalid and duplicate rows."""
    requests = read_requests(spark, data_dir).select(
        "unique_key",
        "created_date",
        "closed_date",
        "status",
        "problem",
        "agency",
        "borough",
        "bbl",
        "community_board",
    )
    return sample_at_random(requests, fraction, seed, limit)


def _union_requests_and_lots(requests: DataFrame, lots: DataFrame) -> DataFrame:
    return union_with_label("dataset", {"requests": requests, "lots": lots})
