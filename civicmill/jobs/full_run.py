"""The end-to-end pipeline, from raw data through Silver to Gold."""

import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicmill.functions.times import UTC_ZONE
from civicmill.jobs.directory import publish_directory
from civicmill.jobs.evidence import RawSource, as_raw_source
from civicmill.jobs.gold import publish_gold
from civicmill.jobs.layout import (
    DATE_QUARANTINE,
    ID_QUARANTINE,
    LOT_LOOKUP,
    LOT_QUARANTINE,
    SILVER,
    OutputFolder,
)
from civicmill.jobs.silver import publish_silver_with_audit
from civicmill.operators.gates import QualityGateError
from civicmill.operators.profiling import count_by
from civicmill.plans.versions import apply_to_snapshot
from civicmill.session import run_concurrently
from civicmill.settings import DEFAULT_THRESHOLDS, Thresholds
from civicmill.sources.csv_exports import CsvExports
from civicmill.sources.schemas import LOTS, REQUESTS, Dataset
from civicmill.sources.scratch import scratch_scope, materialize_with_metrics

log = logging.getLogger(__name__)


def load_exports(exports: CsvExports, dataset: Dataset) -> RawSource:
    """Load raw rows from CSV exports. Files missing required columns are rejected entirely and logged.

    The CSV is parsed once and materialized as Parquet, because the jobs read their input several times.
    """
    df, metrics = materialize_with_metrics(
        exports.read_with_verdicts(dataset), dataset.name, rows=F.count_if("accepted")
    )
    if metrics["rows"] == 0:
        raise QualityGateError(
            f"No export of the {dataset.name} has both rows and the required columns."
        )
    file_counts = exports.check_required(dataset.required).join(
        count_by(df, "file_name"), "file_name", "left"
    )
    export_summary = file_counts.select(
        "file_name", "records", "missing_columns"
    ).fillna({"records": 0})
    return RawSource(
        df.filter("accepted").drop("file_name", "accepted"),
        exports.files(),
        export_summary,
    )


def load_bronze(
    spark: SparkSession, requests: CsvExports, lots: CsvExports
) -> list[RawSource]:
    """Run the Bronze stage, loading the request and lot exports concurrently."""
    with _log_stage("Bronze"):
        return run_concurrently(
            spark,
            lambda: load_exports(requests, REQUESTS),
            lambda: load_exports(lots, LOTS),
        )


def rebuild(
    requests: RawSource | DataFrame,
    lots: RawSource | DataFrame,
    output: OutputFolder,
    as_of: datetime,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    zone: str = UTC_ZONE,
) -> dict[str, DataFrame]:
    """Fully rebuild Silver, its audit tables, Gold and the property directory.

    If Silver fails its checks or would be empty, the existing output is left unchanged. Returns the
    written Silver table, its three quarantine tables and the nine Gold tables.
    """
    with _log_stage("Silver"):
        written = publish_silver_with_audit(
            as_raw_source(requests), as_raw_source(lots), output, as_of, zone
        )
    with _log_stage("Gold"):
        gold = publish_gold(output.table(SILVER), output, thresholds)
        publish_directory(output.table(LOT_LOOKUP), output)
    return {
        name: written[name]
        for name in (SILVER, ID_QUARANTINE, DATE_QUARANTINE, LOT_QUARANTINE)
    } | gold


def rebuild_from_exports(
    requests: CsvExports,
    lots: CsvExports,
    output: OutputFolder,
    as_of: datetime,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    zone: str = UTC_ZONE,
) -> dict[str, DataFrame]:
    """Load the CSV exports and run ``rebuild`` on them."""
    with scratch_scope(output.spark):
        return rebuild(
            *load_bronze(output.spark, requests, lots), output, as_of, thresholds, zone
        )


def refresh(
    snapshot: RawSource | DataFrame,
    versions: DataFrame,
    lots: RawSource | DataFrame,
    output: OutputFolder,
    as_of: datetime,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    zone: str = UTC_ZONE,
) -> dict[str, DataFrame]:
    """Run the monthly refresh: apply newer request versions to the snapshot, then rebuild."""
    with scratch_scope(output.spark):
        snapshot_df, files, exports = as_raw_source(snapshot)
        requests = RawSource(
            apply_to_snapshot(snapshot_df, versions),
            files.union(as_raw_source(versions).files),
            exports,
        )
        return rebuild(requests, lots, output, as_of, thresholds, zone)


@contextmanager
def _log_stage(name: str) -> Iterator[None]:
    start_time = time.monotonic()
    try:
        yield
    except Exception:
        log.error(
            "The %s stage failed after %.1f s.", name, time.monotonic() - start_time
        )
        raise
    log.info("The %s stage succeeded in %.1f s.", name, time.monotonic() - start_time)
