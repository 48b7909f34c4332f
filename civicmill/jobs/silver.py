"""Publish Silver and its three quarantine tables."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame

from civicmill.functions.times import UTC_ZONE
from civicmill.jobs.evidence import RawSource, build_audit_tables
from civicmill.jobs.layout import (
    DATE_QUARANTINE,
    ID_QUARANTINE,
    LOT_LOOKUP,
    LOT_QUARANTINE,
    SILVER,
    OutputFolder,
)
from civicmill.operators.gates import QualityGateError, enforce_counts
from civicmill.plans.silver import PUBLISHING_CHECKS, build_silver
from civicmill.session import run_concurrently
from civicmill.sources.scratch import scratch_scope

log = logging.getLogger(__name__)


def publish_silver(
    requests: DataFrame,
    lots: DataFrame,
    output: OutputFolder,
    as_of: datetime,
    allow_empty: bool = True,
    zone: str = UTC_ZONE,
) -> dict[str, DataFrame]:
    """Build and overwrite Silver, the quarantine tables and the lot lookup from the raw tables.

    Nothing is written unless row counts reconcile, keys are unique and the join preserves the row
    count. Raw timestamps and a naive ``as_of`` are interpreted in the time zone given by ``zone``.
    Returns the written tables.
    """
    return _publish(requests, lots, output, as_of, allow_empty, zone)[0]


def publish_silver_with_audit(
    requests: RawSource,
    lots: RawSource,
    output: OutputFolder,
    as_of: datetime,
    zone: str = UTC_ZONE,
) -> dict[str, DataFrame]:
    """Like ``publish_silver``, and replace the run's evidence too. Fails if Silver would be empty."""
    written, counts = _publish(requests.rows, lots.rows, output, as_of, False, zone)
    return written | output.overwrite(
        build_audit_tables(written, counts, requests, lots, as_of, zone)
    )


def _publish(
    requests: DataFrame,
    lots: DataFrame,
    output: OutputFolder,
    as_of: datetime,
    allow_empty: bool,
    zone: str,
) -> tuple[dict[str, DataFrame], dict[str, int]]:
    with scratch_scope(output.spark):
        silver = build_silver(requests, lots, as_of, zone)
        # Silver's query plan is wide and slow to analyse, so analyse it while the checks run.
        counts, cleaned = run_concurrently(
            output.spark,
            lambda: enforce_counts(silver.counts(), PUBLISHING_CHECKS),
            lambda: silver.requests,
        )
        if counts["silver_rows"] == 0 and not allow_empty:
            raise QualityGateError("No request is usable, so Silver would be empty.")
        written = output.overwrite(
            {
                SILVER: cleaned,
                ID_QUARANTINE: silver.screened.rejected_ids,
                DATE_QUARANTINE: silver.screened.rejected_dates,
                LOT_QUARANTINE: silver.lots.rejected,
                LOT_LOOKUP: silver.lots.accepted,
            }
        )
    unmatched_count = counts["silver_rows"] - counts["matched_rows"]
    log.info(
        "Published Silver: %d matched and %d unmatched requests.",
        counts["matched_rows"],
        unmatched_count,
    )
    log.info(
        "Quarantined %(rejected_ids)d IDs, %(rejected_dates)d dates and %(rejected_lots)d lots.",
        counts,
    )
    return written, counts
