"""Gold layer: the nine aggregate tables built from Silver."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicmill.operators.gates import count_where, require_columns
from civicmill.operators.sampling import sample_by_key
from civicmill.plans import demand, peers, properties, resolution
from civicmill.plans.silver import is_matched
from civicmill.session import run_concurrently
from civicmill.settings import DEFAULT_THRESHOLDS, Thresholds
from civicmill.sources.scratch import store

GOLD_TABLES = (
    "demand_by_area_month",
    "demand_by_complaint_borough",
    "resolution_by_agency_complaint",
    "resolution_by_borough_month",
    "property_profile",
    "property_repeat_problems",
    "property_repeat_summary",
    "property_peer_comparison",
    "property_type_variety",
)

# Tables that cover every in-scope request, each paired with the Silver count its total_requests must sum to.
RECONCILIATION_CHECKS = {
    "demand_by_area_month": ("silver_rows", "demand_by_area_month"),
    "demand_by_complaint_borough": ("typed_rows", "demand_by_complaint_borough"),
    "resolution_by_agency_complaint": ("silver_rows", "resolution_by_agency_complaint"),
    "resolution_by_borough_month": ("silver_rows", "resolution_by_borough_month"),
    "property_profile": ("matched_rows", "property_profile"),
    "property_peer_comparison": ("matched_rows", "property_peer_comparison"),
    "property_type_variety": ("matched_rows", "property_type_variety"),
}

# The lot attributes and the full set of Silver columns required by the Gold aggregations.
BASE_LOT_ATTRIBUTES = properties.PROFILE_LOT_ATTRIBUTES
BASE_COLUMNS = (
    "request_id",
    "created_at",
    "closed_at",
    "request_year",
    "request_month",
    "status",
    "resolution_hours",
    "lifecycle_quality_status",
    "complaint_type",
    "agency",
    "borough",
    "community_board",
    "incident_zip",
    "bbl",
    "lot_match_status",
    *(f"lot_{name}" for name in BASE_LOT_ATTRIBUTES),
)


def select_gold_base(
    silver_df: DataFrame, sample_percent: int | None = None
) -> DataFrame:
    """Select the Silver columns required by Gold, optionally taking a deterministic sample for development."""
    require_columns(silver_df, BASE_COLUMNS, "Silver")
    return sample_by_key(silver_df.select(*BASE_COLUMNS), "request_id", sample_percent)


def build_lot_aggregates(silver_df: DataFrame) -> DataFrame:
    """Pre-aggregate Silver's matched requests into the shared input for all property tables."""
    return properties.preaggregate_requests(_select_matched_with_attributes(silver_df))


def build_lot_profiles(
    silver_df: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Build only the ``property_profile`` table."""
    return properties.build_profile_from_enriched(
        _select_matched_with_attributes(silver_df), thresholds
    )


def build_gold(
    silver_df: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    sample_percent: int | None = None,
) -> dict[str, DataFrame]:
    """Build the nine Gold tables, keyed by table name.

    Every plan that scans Silver is materialized, so the results are cheap to validate and write.
    Silver is scanned five times, reading a few columns each time: for the two demand tables, the
    two resolution tables, and the lot aggregates.
    """
    spark = silver_df.sparkSession
    base_df = select_gold_base(silver_df, sample_percent)

    def materialize_all(**plans: DataFrame) -> dict[str, DataFrame]:
        return dict(
            zip(
                plans,
                run_concurrently(
                    spark, *(partial(store, plan, name) for name, plan in plans.items())
                ),
            )
        )

    def build_area_tables() -> dict[str, DataFrame]:
        return materialize_all(
            demand_by_area_month=demand.aggregate_by_area_month(base_df),
            demand_by_complaint_borough=demand.aggregate_by_complaint_borough(base_df),
            resolution_by_agency_complaint=resolution.aggregate_by_agency_complaint(
                base_df, thresholds
            ),
            resolution_by_borough_month=resolution.aggregate_by_borough_month(
                base_df, thresholds
            ),
        )

    def build_property_tables() -> dict[str, DataFrame]:
        aggregates_df = store(build_lot_aggregates(base_df), "tallies")
        tables = materialize_all(
            property_profile=properties.build_profile_from_aggregates(
                aggregates_df, thresholds
            ),
            property_repeat_problems=properties.find_repeat_problems_from_aggregates(
                aggregates_df, thresholds
            ),
        )
        profiles_df, problems_df = tables.values()
        return tables | {
            "property_repeat_summary": properties.repeat_summary(
                problems_df, profiles_df
            ),
            "property_peer_comparison": peers.compare_to_peers(profiles_df, thresholds),
            "property_type_variety": properties.compute_type_variety_from_aggregates(
                aggregates_df, profiles_df, thresholds
            ),
        }

    property_tables, area_tables = run_concurrently(
        spark, build_property_tables, build_area_tables
    )
    return area_tables | property_tables


def totals(
    silver_df: DataFrame, gold_tables: Mapping[str, DataFrame]
) -> list[DataFrame]:
    """Return single-row DataFrames with the counts ``RECONCILIATION_CHECKS`` uses to reconcile Gold with Silver."""
    total_requests = F.coalesce(F.sum("total_requests"), F.lit(0))
    expected_df = count_where(
        silver_df,
        silver_rows=F.lit(True),
        typed_rows=F.isnotnull("complaint_type"),
        matched_rows=is_matched(),
    )
    return [
        expected_df,
        *(
            gold_tables[name].agg(total_requests.alias(name))
            for name in RECONCILIATION_CHECKS
        ),
    ]


def _select_matched_with_attributes(silver_df: DataFrame) -> DataFrame:
    return silver_df.filter(is_matched()).withColumnsRenamed(
        {f"lot_{name}": name for name in properties.PROFILE_LOT_ATTRIBUTES}
    )
