"""Quarantine tables, acceptance checks and data quality summaries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicmill.jobs.layout import DATE_QUARANTINE, ID_QUARANTINE, LOT_QUARANTINE
from civicmill.operators.gates import enforce_checks
from civicmill.plans import quality
from civicmill.plans.screening import screen_lots, screen_request_ids, screen_requests
from civicmill.plans.silver import build_silver
from civicmill.queries.shared import compute_silver_requests, load_usable_requests
from civicmill.settings import SNAPSHOT_AS_OF
from civicmill.sources.raw import read_lots, read_requests


def quarantine_request_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requests with a missing or invalid ID, and the rows dropped when deduplicating by ID."""
    return screen_request_ids(read_requests(spark, data_dir)).rejected.select(
        "request_id",
        "unique_key",
        "created_date",
        "closed_date",
        "status",
        "agency",
        "problem",
        "bbl",
        "borough",
        "quality_reason",
    )


def quarantine_request_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requests with a valid ID whose creation time is missing, unparseable, before 1900 or in the future."""
    rejected = screen_requests(
        read_requests(spark, data_dir), SNAPSHOT_AS_OF
    ).rejected_dates
    return rejected.select(
        "request_id", "created_at_raw", "created_at", "quality_reason"
    )


def quarantine_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lots with a missing, invalid or duplicate key."""
    return screen_lots(read_lots(spark, data_dir)).rejected.select(
        "bbl_raw",
        "bbl",
        "address",
        "landuse",
        "bldgclass",
        "unitsres",
        F.col("lotarea_raw").alias("lotarea"),
        "quality_reason",
    )


def quality_disposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality status and all reason codes for each raw request."""
    dispositions = quality.classify_requests(
        read_requests(spark, data_dir), SNAPSHOT_AS_OF
    )
    return dispositions.select("request_id", "quality_status", "quality_reason_codes")


def reconciliation_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted, flagged, quarantined and duplicate raw requests."""
    return quality.build_reconciliation_ledger(quality_disposition(spark, data_dir))


def check_silver_gates(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return one row per Silver acceptance check. If ``strict``, raise with the counts of any failed check."""
    checks = build_silver(
        read_requests(spark, data_dir), read_lots(spark, data_dir), SNAPSHOT_AS_OF
    ).checks()
    return enforce_checks(checks) if strict else checks


def summary_field_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row summary of defects in the raw requests' key, location and category fields."""
    return quality.count_field_defects(read_requests(spark, data_dir))


def summary_lifecycle_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row summary of defects in the raw requests' dates and statuses."""
    return quality.count_lifecycle_defects(
        read_requests(spark, data_dir), SNAPSHOT_AS_OF
    )


def summary_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts for each status column, over all raw requests and lots."""
    return quality.count_statuses(
        read_requests(spark, data_dir), read_lots(spark, data_dir), SNAPSHOT_AS_OF
    )


def summary_quarantine_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each quarantine table by rejection reason."""
    requests = screen_requests(read_requests(spark, data_dir), SNAPSHOT_AS_OF)
    quarantines = {
        ID_QUARANTINE: requests.rejected_ids,
        DATE_QUARANTINE: requests.rejected_dates,
        LOT_QUARANTINE: screen_lots(read_lots(spark, data_dir)).rejected,
    }
    return quality.count_quarantine_reasons(quarantines)


def summary_match_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count Silver requests matched to a lot, and unmatched requests by reason."""
    return quality.compute_match_coverage(compute_silver_requests(spark, data_dir))


def summary_closing_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw requests by normalized status and closing date state."""
    return quality.count_closing_states(read_requests(spark, data_dir), SNAPSHOT_AS_OF)


def summary_borough_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests whose borough conflicts with their community board or lot key."""
    return quality.find_borough_conflicts(load_usable_requests(spark, data_dir))
