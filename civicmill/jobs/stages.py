"""Standalone jobs for the three cleaning stages, for working on one stage at a time.

Each writes an accepted table and a quarantine table, and returns the written accepted table. The
quarantine tables have the same names as Silver's, so use a separate output folder for these jobs.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicmill.cleaning.request_fields import clean_request_fields, request_id
from civicmill.functions.times import to_timestamp_column
from civicmill.jobs.layout import (
    DATE_QUARANTINE,
    ID_QUARANTINE,
    LOT_LOOKUP,
    LOT_QUARANTINE,
    REQUEST_FIELDS,
    REQUEST_LIFECYCLE,
    OutputFolder,
)
from civicmill.operators.columns import add_missing_columns, alias_columns
from civicmill.operators.gates import count_rows, count_where, enforce_counts
from civicmill.plans.screening import (
    ScreeningResult,
    screen_lots,
    screen_request_dates,
    screen_request_ids,
)
from civicmill.sources.scratch import scratch_scope


def publish_request_fields(requests: DataFrame, output: OutputFolder) -> DataFrame:
    """Clean keys, locations and categories into ``request_fields``, quarantining invalid and duplicate IDs."""
    with scratch_scope(output.spark):
        accepted, rejected = screen_request_ids(requests)
        screened = ScreeningResult(clean_request_fields(accepted), rejected)
        validate_split(
            requests, screened, F.col("request_id_status") == "valid", key="request_id"
        )
        return _publish(screened, output, REQUEST_FIELDS, ID_QUARANTINE)


def publish_request_lifecycle(
    requests: DataFrame, output: OutputFolder, as_of: datetime
) -> DataFrame:
    """Clean timestamps and statuses into ``request_lifecycle``, quarantining invalid creation times."""
    requests_with_id = add_missing_columns(requests, ["unique_key"]).withColumn(
        "request_id", request_id()
    )
    screened = screen_request_dates(requests_with_id, as_of)
    validate_split(
        requests, screened, F.col("created_at") <= to_timestamp_column(as_of)
    )
    return _publish(screened, output, REQUEST_LIFECYCLE, DATE_QUARANTINE)


def publish_lot_lookup(lots: DataFrame, output: OutputFolder) -> DataFrame:
    """Clean the lots into ``lot_lookup``, quarantining invalid and ambiguous keys."""
    with scratch_scope(output.spark):
        screened = screen_lots(lots)
        validate_split(lots, screened, F.col("bbl_status") == "valid", key="bbl")
        return _publish(screened, output, LOT_LOOKUP, LOT_QUARANTINE)


def validate_split(
    source: DataFrame,
    screened: ScreeningResult,
    is_valid: Column,
    key: str | None = None,
) -> None:
    """Fail if row counts do not reconcile with the source or any accepted row is invalid.

    If ``key`` is given, it must be unique among the accepted rows. Otherwise no rows are rejected as
    duplicates, so every rejected row must be invalid.
    """
    accepted_aggs = alias_columns(
        accepted=F.count("*"), accepted_usable=F.count_if(is_valid)
    )
    checks = {
        "rows_conserved": ("source", "accepted", "rejected"),
        "accepted_rows_usable": ("accepted", "accepted_usable"),
    }
    rejected_conditions = {"rejected": F.lit(True)}
    if key:
        accepted_aggs.append(F.count_distinct(key).alias("accepted_keys"))
        checks["accepted_keys_unique"] = ("accepted", "accepted_keys")
    else:
        rejected_conditions["rejected_unusable"] = ~is_valid.eqNullSafe(True)
        checks["rejected_rows_unusable"] = ("rejected", "rejected_unusable")
    counts = (
        count_rows(source, "source"),
        screened.accepted.agg(*accepted_aggs),
        count_where(screened.rejected, **rejected_conditions),
    )
    enforce_counts(counts, checks)


def _publish(
    screened: ScreeningResult, output: OutputFolder, table: str, quarantine: str
) -> DataFrame:
    return output.overwrite({table: screened.accepted, quarantine: screened.rejected})[
        table
    ]
