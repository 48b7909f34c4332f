"""Compare each property's activity with its peer group: same borough, land use and size band.

Peer groups can be heavily skewed, so their members are never sorted. Exact quantiles and
percentiles are computed from a histogram of request counts instead. The histogram stays small
because k distinct counts require at least k * (k + 1) / 2 requests.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicmill.functions.numbers import percentage, rounded_ratio
from civicmill.operators.columns import alias_columns
from civicmill.operators.joins import Lookup
from civicmill.operators.quantiles import build_histogram, quantile
from civicmill.settings import DEFAULT_THRESHOLDS, Thresholds

PEER_KEYS = ("peer_borough", "peer_land_use", "unit_band")
PEER_MEASURES = (
    "peer_properties",
    "peer_median_requests",
    "peer_p90_requests",
    "peer_avg_requests",
)


def compute_group_statistics(profiles_df: DataFrame) -> DataFrame:
    """Compute each peer group's size and its median, 90th-percentile and mean request count."""
    return (
        _build_activity_histogram(_with_peer_keys(profiles_df))
        .select(*PEER_KEYS, *PEER_MEASURES)
        .distinct()
    )


def compare_to_peers(
    profiles_df: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return each property with its peer group statistics, percentile rank and high-activity outlier flag.

    ``profiles_df`` is scanned twice, so pass a materialized table rather than an expensive plan.
    """
    properties_df = _with_peer_keys(profiles_df)
    histogram_lookup = Lookup.of(
        _build_activity_histogram(properties_df), *PEER_KEYS, "total_requests"
    )
    is_outlier = (
        (F.col("peer_properties") >= thresholds.min_peers)
        & (F.col("total_requests") > F.col("peer_p90_requests"))
        & (F.col("activity_ratio") >= thresholds.high_activity_ratio)
    )
    return (
        histogram_lookup.join(properties_df, spread_by="bbl")
        .select(*properties_df.columns, *PEER_MEASURES, "peer_percentile")
        .withColumn(
            "activity_ratio", rounded_ratio("total_requests", "peer_median_requests")
        )
        .withColumn("is_unusually_high", is_outlier)
    )


def _with_peer_keys(profiles_df: DataFrame) -> DataFrame:
    unknown = F.lit("UNKNOWN")
    keys = alias_columns(
        peer_borough=F.coalesce("borough", unknown),
        peer_land_use=F.coalesce("land_use", unknown),
    )
    return profiles_df.select(
        "bbl",
        *keys,
        "unit_band",
        "building_class",
        "residential_units",
        "total_requests",
    )


def _build_activity_histogram(properties_df: DataFrame) -> DataFrame:
    """Return one row per peer group and request count, with group statistics and that count's percentile rank."""
    peer_window = Window.partitionBy(*PEER_KEYS)
    group_size = F.col("group_size")
    frequency = F.col("frequency")
    return build_histogram(properties_df, PEER_KEYS, "total_requests").select(
        *PEER_KEYS,
        "total_requests",
        *alias_columns(
            peer_properties=group_size,
            peer_median_requests=quantile("total_requests", 50).over(peer_window),
            peer_p90_requests=quantile("total_requests", 90).over(peer_window),
            peer_avg_requests=rounded_ratio(
                F.sum(frequency * F.col("total_requests")).over(peer_window), group_size
            ),
            peer_percentile=F.coalesce(
                percentage(F.col("up_to_here") - frequency, group_size - 1), F.lit(0.0)
            ),
        ),
    )
