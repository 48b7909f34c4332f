"""Transformations for the request version feed. Versions are ordered by ``published_at``, then ``update_id``."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicmill.cleaning.lifecycle import (
    clean_lifecycle,
    has_valid_created_at,
    normalize_status,
)
from civicmill.cleaning.request_fields import (
    clean_request_fields,
    has_valid_id,
    request_id,
)
from civicmill.functions.labels import any_of
from civicmill.functions.times import (
    UTC_ZONE,
    TimestampLike,
    as_utc,
    to_timestamp_column,
    is_between,
    parse_timestamp,
)
from civicmill.operators.changes import diff_rows
from civicmill.operators.columns import add_codegen_barrier, union_all
from civicmill.operators.duplicates import get_first_per_key
from civicmill.operators.gates import require_columns
from civicmill.operators.joins import Lookup
from civicmill.operators.positions import anti_join_keys
from civicmill.operators.runs import collapse_runs
from civicmill.plans.screening import (
    ScreeningResult,
    restore_raw_columns,
    created_at_rejection_reason,
    id_rejection_reason,
    split_by_reason,
    get_usable_requests,
)
from civicmill.sources.schemas import REQUESTS
from civicmill.sources.scratch import store

VERSION_ORDER = ("published_at", "update_id")

# Cleaned columns whose changes can affect a published metric.
COMPARED_COLUMNS = (
    "created_at",
    "closed_at",
    "status",
    "resolution_hours",
    "complaint_type",
    "agency",
    "borough",
    "community_board",
    "incident_zip",
    "bbl",
)


def screen_versions(
    versions: DataFrame, as_of: TimestampLike, zone: str = UTC_ZONE
) -> ScreeningResult:
    """Clean versions with a valid ID and creation time, and reject the rest.

    Multiple versions of a request are not treated as duplicates. Supports batch and streaming input.
    """
    require_columns(
        versions, [*VERSION_ORDER, *REQUESTS.required], "the request versions"
    )
    versions_with_id = versions.withColumn("request_id", request_id())
    reason = F.coalesce(id_rejection_reason(), created_at_rejection_reason())
    accepted, rejected = split_by_reason(
        clean_lifecycle(versions_with_id, as_of, zone).withColumn(
            "quality_reason", reason
        )
    )
    return ScreeningResult(
        clean_request_fields(add_codegen_barrier(accepted)),
        restore_raw_columns(rejected, versions_with_id.columns),
    )


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each request, regardless of arrival order or duplicate delivery."""
    return get_first_per_key(
        versions, ["request_id"], [F.desc(name) for name in VERSION_ORDER]
    )


def get_latest_usable_versions(
    versions: DataFrame, as_of: TimestampLike, zone: str = UTC_ZONE
) -> DataFrame:
    """Return the latest usable version of each request in raw form, to avoid cleaning stale versions."""
    usable = versions.filter(has_valid_id() & has_valid_created_at(as_of, zone))
    return get_latest_versions(usable.withColumn("request_id", request_id()))


def filter_newer_than_stored(latest: DataFrame, stored: DataFrame) -> DataFrame:
    """Drop rows from ``latest`` that already have an equal or newer version in ``stored``.

    ``stored`` has one row per request and includes the version columns, which are null for rows
    loaded from a snapshot. ``latest`` is read twice. The stored table is not shuffled unless the
    set of versions is too large to broadcast.
    """
    version = F.struct(*VERSION_ORDER)
    incoming = Lookup.of(
        latest.select("request_id", version.alias("_offered")), "request_id"
    )
    matched = incoming.join(
        stored.filter(F.isnotnull("update_id")), "inner", spread_by=None
    )
    stale_ids = matched.filter(version >= F.col("_offered")).select("request_id")
    return Lookup.of(stale_ids, "request_id").join(latest, "left_anti", spread_by=None)


def apply_to_snapshot(snapshot: DataFrame, versions: DataFrame) -> DataFrame:
    """Upsert the latest version of each request into the raw snapshot.

    The latest version replaces all existing rows for its request. Versions without a valid ID are
    ignored. Dates are not validated here.
    """
    versions_with_id = versions.filter(has_valid_id()).withColumn(
        "request_id", request_id()
    )
    latest = store(
        get_latest_versions(versions_with_id).drop(*VERSION_ORDER), "latest-versions"
    )
    upserted_ids = Lookup.of(latest.select("request_id"), "request_id")
    unchanged = anti_join_keys(
        snapshot.withColumn("request_id", request_id()),
        upserted_ids,
        spread_by="created_date",
    )
    return unchanged.unionByName(latest, allowMissingColumns=True).drop("request_id")


def compute_snapshot_diff(
    snapshot: DataFrame, snapshot_as_of: datetime, versions: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the usable requests added, removed or changed by applying the versions, with the changed columns.

    A request can only change if it has a version or a timestamp between the two as-of times, so
    only rows with those IDs are cleaned and compared.
    """
    as_of_bounds = [
        to_timestamp_column(timestamp)
        for timestamp in sorted(map(as_utc, (snapshot_as_of, as_of)))
    ]
    in_as_of_range = any_of(
        is_between(parse_timestamp(F.trim(name)), *as_of_bounds)
        for name in ("created_date", "closed_date")
    )
    id_dfs = (
        df.select(request_id().alias("request_id"))
        for df in (snapshot.filter(in_as_of_range), versions)
    )
    affected_ids = Lookup.of(union_all(id_dfs).distinct(), "request_id")
    affected_rows = affected_ids.join(
        snapshot.withColumn("request_id", request_id()),
        "left_semi",
        spread_by="created_date",
    )
    snapshot_subset = store(affected_rows.drop("request_id"), "affected")
    before = get_usable_requests(snapshot_subset, snapshot_as_of)
    after = get_usable_requests(apply_to_snapshot(snapshot_subset, versions), as_of)
    return diff_rows(before, after, "request_id", COMPARED_COLUMNS)


def build_status_history(versions: DataFrame) -> DataFrame:
    """Build the status intervals of each request from its versions' publication times."""
    statuses = versions.filter(has_valid_id()).select(
        request_id().alias("request_id"),
        normalize_status("status").alias("status"),
        *VERSION_ORDER
    )
    return collapse_runs(
        store(statuses.distinct(), "statuses"), "request_id", "status", *VERSION_ORDER
    )
