"""Paths, partitioning and encodings of the published tables in an output folder."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from civicmill.session import run_concurrently
from civicmill.sources.change_log import ChangeLog
from civicmill.sources.encodings import COMPACT_WRITE_OPTIONS, fast_write_options
from civicmill.sources.tables import ParquetTable

# Silver and its quarantine tables. The Gold table names are defined in plans.gold.
SILVER = "silver_requests"
ID_QUARANTINE = "quarantine_request_ids"
DATE_QUARANTINE = "quarantine_request_dates"
LOT_QUARANTINE = "quarantine_lots"
VERSION_QUARANTINE = "quarantine_request_versions"

# The run's audit report (see jobs.evidence) and the directory of properties with their metrics.
QUALITY_EVIDENCE = "quality_evidence"
PROPERTY_DIRECTORY = "property_directory"

# Outputs of the individual cleaning stages.
REQUEST_FIELDS = "request_fields"
REQUEST_LIFECYCLE = "request_lifecycle"
LOT_LOOKUP = "lot_lookup"

# Tables maintained by the streaming jobs.
ACCEPTED_VERSIONS = "accepted_versions"
REJECTED_VERSIONS = "rejected_versions"
CURRENT_REQUESTS = "current_requests"
DAILY_DEMAND = "daily_demand"
REPEAT_ALERTS = "repeat_alerts"

PARTITIONS = {
    SILVER: ("request_year", "request_month"),
    "demand_by_area_month": ("request_year",),
    "resolution_by_borough_month": ("request_year",),
}

# Tables with all source columns are mostly kept for audits. Analyses group and filter by this subset.
CATEGORY_COLUMNS = (
    "request_month",
    "status",
    "lifecycle_quality_status",
    "complaint_type",
    "agency",
    "borough",
    "community_board",
    "incident_zip",
    "lot_match_status",
    "lot_land_use",
    "lot_building_class",
)
ENCODINGS = {
    SILVER: COMPACT_WRITE_OPTIONS,
    REQUEST_FIELDS: fast_write_options(CATEGORY_COLUMNS),
    REQUEST_LIFECYCLE: fast_write_options(CATEGORY_COLUMNS, compression="snappy"),
    ACCEPTED_VERSIONS: fast_write_options(CATEGORY_COLUMNS),
}


@dataclass(frozen=True)
class OutputFolder:
    """A folder with one Parquet table per sub-folder, named after the table."""

    spark: SparkSession
    path: str

    def __post_init__(self) -> None:
        if not self.path.strip():
            raise ValueError("The output folder's path is empty.")

    def table(self, name: str, batch_id: int | None = None) -> ParquetTable:
        """Return the named table, or its partition for one streaming micro-batch if ``batch_id`` is given."""
        path = f"{self.path.rstrip('/')}/{name}" + (
            "" if batch_id is None else f"/batch_id={batch_id}"
        )
        return ParquetTable(
            self.spark, path, PARTITIONS.get(name, ()), ENCODINGS.get(name)
        )

    def change_log(
        self, name: str, keys: tuple[str, ...], order: tuple[str, ...] = ()
    ) -> ChangeLog:
        """Return the named table as a change log, for streams that update rows."""
        return ChangeLog(self.spark, self.table(name).path, keys, order)

    def overwrite(
        self, tables: Mapping[str, DataFrame], batch_id: int | None = None
    ) -> dict[str, DataFrame]:
        """Overwrite the named tables concurrently and return DataFrames that read the written files."""
        writes = (
            partial(self.table(name, batch_id).overwrite, df)
            for name, df in tables.items()
        )
        return dict(zip(tables, run_concurrently(self.spark, *writes), strict=True))

    def read(self, names: Sequence[str]) -> dict[str, DataFrame]:
        """Read the named tables."""
        return dict(
            zip(
                names,
                run_concurrently(
                    self.spark, *(self.table(name).read for name in names)
                ),
                strict=True,
            )
        )
