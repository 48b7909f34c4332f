"""Clean and validate request timestamps and statuses, and compute resolution time."""

from collections.abc import Iterable
from datetime import datetime
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicmill.cleaning.vocabulary import CLOSED, STATUSES
from civicmill.functions.labels import decode, first_matching_label
from civicmill.functions.numbers import integer_divide
from civicmill.functions.text import normalize_whitespace, trim_to_null
from civicmill.functions.times import (
    SECONDS_PER_HOUR,
    UTC_ZONE,
    TimestampLike,
    classify_local_time,
    to_timestamp_column,
    is_between,
    local_to_utc,
    parse_timestamp,
    utc_date,
)
from civicmill.operators.columns import (
    derive_columns,
    evaluate_once,
    add_missing_columns,
    preserve_raw_columns,
)
from civicmill.operators.gates import require_columns

# Earlier timestamps (in the source's local time) are sentinel values for "unknown".
MIN_VALID_TIMESTAMP = datetime(1900, 1, 1)

# status_raw is trimmed, like the raw timestamps, so the original value is preserved as status_source.
RAW_STATUS = {"status": "status_source"}

# Reason code -> SQL failure condition over the cleaned columns, most severe first.
# A failed created_at check makes a request unusable; other failures at most nullify its resolution time.
CREATED_AT_CHECKS = {
    "missing_created_at": "created_at_missing",
    "invalid_created_at": "created_at_parse_failed",
    "created_at_before_1900": "created_at_before_1900",
    "future_created_at": "created_at_is_future",
}
CLOSED_AT_CHECKS = {
    "closed_at_before_1900": "closed_at_before_1900",
    "invalid_closed_at": "closed_at_parse_failed",
    "future_closed_at": "closed_at_is_future",
    "closed_before_created": "closed_before_created",
    "missing_status": "status IS NULL",
    "closed_status_missing_closed_date": "closed_status_missing_closed_date",
    "non_closed_status_has_closed_date": "non_closed_status_has_closed_date",
}
STATUS_DATE_CONFLICTS = {
    "missing_status": "status IS NULL",
    "closed_at_before_1900": "closed_at_before_1900",
    "invalid_closed_date": "closed_at_parse_failed",
    "future_closed_at": "closed_at_is_future",
    "closed_status_missing_closed_date": "closed_status_missing_closed_date",
    "non_closed_status_has_closed_date": "non_closed_status_has_closed_date",
}

TIMESTAMP_COLUMNS = ("created_at", "closed_at")
TIMESTAMP_ISSUES = ("missing", "parse_failed", "before_1900", "is_future")
TIMESTAMP_FLAGS = (
    *(
        f"{column}_{issue}"
        for column in TIMESTAMP_COLUMNS
        for issue in TIMESTAMP_ISSUES
    ),
    "closed_before_created",
)
STATUS_FLAGS = (
    "closed_status_missing_closed_date",
    "non_closed_status_has_closed_date",
)

# Source column -> output column for timestamps that may be absent from an export.
OPTIONAL_TIMESTAMP_COLUMNS = {
    "due_date": "due_at",
    "resolution_action_updated_date": "resolution_action_updated_at",
}


def clean_lifecycle(
    requests: DataFrame, as_of: TimestampLike, zone: str = UTC_ZONE
) -> DataFrame:
    """Add parsed timestamps, normalized status, resolution hours, and data quality flags and labels.

    Timestamps after ``as_of`` are kept but flagged; sentinel values before 1900 become null. Due and
    last-action timestamps are parsed when present, but are not validated.

    Source strings are interpreted in time zone ``zone``, which also determines the request year and month.
    Output timestamps are UTC; ``created_clock`` and ``closed_clock`` flag local times in a DST gap or overlap.
    """
    require_columns(requests, ["created_date", "closed_date", "status"], "the requests")
    prepared_df = preserve_raw_columns(
        add_missing_columns(requests, OPTIONAL_TIMESTAMP_COLUMNS), RAW_STATUS
    )
    return derive_columns(prepared_df, _lifecycle_rules(as_of, zone)).drop(
        "_created", "_closed"
    )


def build_rule_conditions(*rule_sets: dict[str, str]) -> dict[str, Column]:
    """Convert named SQL conditions to Column rules for ``first_matching_label`` or ``all_matching_labels``."""
    return {
        name: F.expr(condition)
        for rule_set in rule_sets
        for name, condition in rule_set.items()
    }


def normalize_status(column: str) -> Column:
    """Map known statuses to their canonical spelling; only normalize whitespace in other values."""
    text = normalize_whitespace(column)
    normalized = F.coalesce(
        decode(F.lower(text), {status.lower(): status for status in STATUSES}), text
    )
    return F.when(F.col(column) == CLOSED, CLOSED).otherwise(normalized)


def has_valid_created_at(as_of: TimestampLike, zone: str = UTC_ZONE) -> Column:
    """Return whether a raw request passes all ``CREATED_AT_CHECKS``. Never null."""
    created = local_to_utc(zone, parse_timestamp(F.trim("created_date")))
    return _null_as_false(
        is_between(
            created,
            to_timestamp_column(MIN_VALID_TIMESTAMP, zone),
            to_timestamp_column(as_of, zone),
        )
    )


def is_unresolved(terminal_statuses: Iterable[str] = (CLOSED,)) -> Column:
    """Return whether a cleaned request has a non-terminal status, or null if its status is null."""
    return ~F.col("status").isin(*terminal_statuses)


@cache
def _lifecycle_rules(as_of: TimestampLike, zone: str) -> Iterable[dict[str, Column]]:
    created = F.col("_created")
    closed = F.col("_closed")
    trimmed_columns = {
        "created_at_raw": trim_to_null("created_date"),
        "closed_at_raw": trim_to_null("closed_date"),
        "status_raw": trim_to_null("status_source"),
        **{name: F.trim(source) for source, name in OPTIONAL_TIMESTAMP_COLUMNS.items()},
    }
    # Parse these in a separate step to keep the next step's generated code small; see add_codegen_barrier.
    optional_columns = {
        name: local_to_utc(zone, parse_timestamp(F.col(name)))
        for name in OPTIONAL_TIMESTAMP_COLUMNS.values()
    }
    parsed_columns = {
        "status": normalize_status("status_source"),
        "_created": evaluate_once(parse_timestamp(F.col("created_at_raw"))),
        "_closed": parse_timestamp(F.col("closed_at_raw")),
    }
    validated_columns = {
        **_validate_timestamp("created_at", created, as_of, zone),
        **_validate_timestamp("closed_at", closed, as_of, zone),
        "is_closed_status": F.col("status").eqNullSafe(CLOSED),
    }
    has_sentinel = F.col("created_at_before_1900") | F.col("closed_at_before_1900")
    closed_before_created = local_to_utc(zone, closed) < local_to_utc(zone, created)
    local_created_date = utc_date(F.when(F.isnotnull("created_at"), created))
    derived_columns = {
        "closed_before_created": _null_as_false(closed_before_created)
        & ~F.col("closed_at_before_1900"),
        "closed_status_missing_closed_date": F.col("is_closed_status")
        & F.col("closed_at_missing"),
        "non_closed_status_has_closed_date": _null_as_false(is_unresolved())
        & closed.isNotNull()
        & ~has_sentinel,
        "request_year": F.year(local_created_date),
        "request_month": F.month(local_created_date),
        "resolution_hours": _resolution_hours(),
    }
    label_columns = {
        "status_date_consistency": first_matching_label(
            build_rule_conditions(STATUS_DATE_CONFLICTS), otherwise="consistent"
        ),
        "lifecycle_quality_status": first_matching_label(
            build_rule_conditions(CREATED_AT_CHECKS, CLOSED_AT_CHECKS), otherwise="ok"
        ),
        "created_clock": F.when(
            F.isnotnull("created_at"), classify_local_time(zone, created)
        ),
        "closed_clock": F.when(
            F.isnotnull("closed_at"), classify_local_time(zone, closed)
        ),
        "source_time_zone": F.lit(zone),
    }
    return (
        trimmed_columns,
        optional_columns,
        parsed_columns,
        validated_columns,
        derived_columns,
        label_columns,
    )


def _validate_timestamp(
    name: str, parsed: Column, as_of: TimestampLike, zone: str
) -> dict[str, Column]:
    is_missing = F.isnull(f"{name}_raw")
    is_sentinel = parsed < to_timestamp_column(MIN_VALID_TIMESTAMP)
    return {
        name: F.when(~is_sentinel, local_to_utc(zone, parsed)),
        f"{name}_missing": is_missing,
        f"{name}_parse_failed": ~is_missing & parsed.isNull(),
        f"{name}_before_1900": _null_as_false(is_sentinel),
        f"{name}_is_future": _null_as_false(
            local_to_utc(zone, parsed) > to_timestamp_column(as_of, zone)
        ),
    }


def _resolution_hours() -> Column:
    """Return the hours from creation to closure, rounded half up to two decimal places.

    Null unless the request is closed and ``closed_at`` is after ``created_at`` and not in the future.
    """
    seconds = F.unix_seconds("closed_at") - F.unix_seconds("created_at")
    seconds_per_hundredth = SECONDS_PER_HOUR // 100
    is_valid = F.col("is_closed_status") & (seconds > 0) & ~F.col("closed_at_is_future")
    return F.when(
        is_valid,
        integer_divide(seconds + seconds_per_hundredth // 2, seconds_per_hundredth)
        / 100,
    )


def _null_as_false(condition: Column) -> Column:
    return F.coalesce(condition, F.lit(False))
