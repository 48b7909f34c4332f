"""Validate and deduplicate requests and lots, recording a reason for each rejected row.

A request is rejected only for its ID or its creation time, and a lot only for its key. Deduplication
runs before date validation, so an ID is lost if its retained row has an invalid creation time. The
row with the lowest fingerprint is retained, which is arbitrary but deterministic.
"""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicmill.cleaning.lifecycle import (
    CREATED_AT_CHECKS,
    RAW_STATUS,
    clean_lifecycle,
    build_rule_conditions,
    has_valid_created_at,
)
from civicmill.cleaning.lots import clean_lots
from civicmill.cleaning.request_fields import (
    clean_request_fields,
    has_valid_id,
    request_id,
)
from civicmill.functions.labels import first_matching_label
from civicmill.functions.text import is_blank, row_fingerprint
from civicmill.functions.times import UTC_ZONE
from civicmill.operators.columns import alias_columns, add_codegen_barrier, union_all
from civicmill.operators.duplicates import (
    DuplicateSplit,
    drop_non_unique_keys,
    deduplicate_by_key,
    flag_duplicates,
    flag_non_unique_keys,
    split_duplicate_candidates,
)
from civicmill.operators.gates import require_columns
from civicmill.sources.schemas import REQUESTS
from civicmill.sources.scratch import store


class ScreeningResult(NamedTuple):
    """Accepted and rejected rows. Rejected rows keep their source values and get a ``quality_reason``."""

    accepted: DataFrame
    rejected: DataFrame


class RequestScreeningResult(NamedTuple):
    """Raw requests split into usable rows and rows rejected by ID or date validation.

    ``counts`` is a single row with the ``raw_requests`` and ``accepted_requests`` counts.
    """

    usable: DataFrame
    rejected_ids: DataFrame
    rejected_dates: DataFrame
    counts: DataFrame


def split_by_reason(tagged: DataFrame) -> ScreeningResult:
    """Split rows into accepted (null ``quality_reason``) and rejected."""
    is_usable = F.isnull("quality_reason")
    return ScreeningResult(
        tagged.filter(is_usable).drop("quality_reason"), tagged.filter(~is_usable)
    )


def id_rejection_reason() -> Column:
    """Return the rejection reason for a raw request's ID, or null if it is valid."""
    return first_matching_label(
        {
            "missing_request_id": is_blank("unique_key"),
            "invalid_request_id": ~has_valid_id(),
        }
    )


def created_at_rejection_reason() -> Column:
    """Return the rejection reason for a cleaned request's creation time, or null if it is valid."""
    return first_matching_label(build_rule_conditions(CREATED_AT_CHECKS))


def tag_request_ids(requests: DataFrame) -> DataFrame:
    """Add ``request_id`` to every raw row, and set ``quality_reason`` on all but one row per valid ID."""
    split = _split_rejection_candidates(requests)
    return union_all([split.clear.drop(split.key), _tag_rejection_candidates(split)])


def screen_request_ids(requests: DataFrame) -> ScreeningResult:
    """Accept one raw row per valid request ID. Both accepted and rejected rows get a ``request_id`` column."""
    split = _split_rejection_candidates(requests)
    accepted_candidates, rejected = split_by_reason(
        store(_tag_rejection_candidates(split), "set-aside")
    )
    return ScreeningResult(
        split.clear.drop(split.key).unionByName(accepted_candidates), rejected
    )


def screen_request_dates(
    requests: DataFrame, as_of: datetime, zone: str = UTC_ZONE
) -> ScreeningResult:
    """Clean the lifecycle columns and accept the requests with a valid creation time."""
    cleaned = clean_lifecycle(requests, as_of, zone)
    accepted, rejected = split_by_reason(
        cleaned.withColumn("quality_reason", created_at_rejection_reason())
    )
    return ScreeningResult(
        add_codegen_barrier(accepted), restore_raw_columns(rejected, requests.columns)
    )


def screen_requests(
    requests: DataFrame, as_of: datetime, zone: str = UTC_ZONE
) -> RequestScreeningResult:
    """Validate IDs, then dates. One full-width scan materializes the rows that either check may reject."""
    has_valid_date = has_valid_created_at(as_of, zone)
    split = _split_rejection_candidates(requests, also_doubt=~has_valid_date)
    outcome_rules = {"bad_id": F.isnotnull("quality_reason"), "cleared": has_valid_date}
    candidates = store(
        _tag_rejection_candidates(split).withColumn(
            "fate", first_matching_label(outcome_rules, "bad_date")
        ),
        "set-aside",
        apart_by="fate",
    )
    rejected_ids, accepted_candidates, rejected_dates = (
        candidates.filter(F.col("fate") == outcome).drop("fate")
        for outcome in (*outcome_rules, "bad_date")
    )
    counts = alias_columns(
        raw_requests=F.lit(split.all_rows).cast("long"),
        accepted_requests=split.clear_rows + F.count("*"),
    )
    return RequestScreeningResult(
        split.clear.drop(split.key).unionByName(
            accepted_candidates.drop("quality_reason")
        ),
        rejected_ids,
        screen_request_dates(
            rejected_dates.drop("quality_reason"), as_of, zone
        ).rejected,
        accepted_candidates.agg(*counts),
    )


def restore_raw_columns(rejected: DataFrame, columns: list[str]) -> DataFrame:
    """Undo lifecycle cleaning so rejected rows can be corrected and reprocessed in their source format."""
    select_exprs = (f"`{RAW_STATUS.get(name, name)}` AS `{name}`" for name in columns)
    return rejected.selectExpr(
        *select_exprs, "created_at_raw", "created_at", "quality_reason"
    )


def screen_lots(lots: DataFrame) -> ScreeningResult:
    """Clean the lots and accept those with a valid, unique key.

    All rows with a duplicate key are rejected: there is no way to tell which is correct, and keeping
    several would fan out the join with requests.
    """
    flagged = flag_non_unique_keys(
        clean_lots(lots), "bbl", "_repeated", spread_by="lotarea_raw"
    )
    reason = F.when(F.isnull("bbl"), F.col("bbl_status")).when(
        F.col("_repeated"), "duplicate_bbl"
    )
    return split_by_reason(
        flagged.withColumn("quality_reason", reason).drop("_repeated")
    )


def get_usable_requests(requests: DataFrame, as_of: datetime) -> DataFrame:
    """Return cleaned requests that pass ID and date validation, for callers that don't need the rejected rows."""
    deduplicated = deduplicate_by_key(
        _with_request_id(requests), "request_id", _fingerprint(requests)
    ).filter(has_valid_id())
    return clean_usable_requests(deduplicated, as_of)


def clean_usable_requests(requests: DataFrame, as_of: datetime) -> DataFrame:
    """Return the fully cleaned requests that have a valid creation time."""
    valid_requests = clean_lifecycle(requests, as_of).filter(
        created_at_rejection_reason().isNull()
    )
    return clean_request_fields(add_codegen_barrier(valid_requests))


def get_usable_lots(lots: DataFrame) -> DataFrame:
    """Return cleaned lots with a valid, unique key, for callers that don't need the rejected rows."""
    return drop_non_unique_keys(clean_lots(lots), "bbl")


def _split_rejection_candidates(
    requests: DataFrame, also_doubt: Column | bool = False
) -> DuplicateSplit:
    keyed = _with_request_id(requests).withColumn(
        "_valid_id", F.when(has_valid_id(), F.col("request_id"))
    )
    return split_duplicate_candidates(keyed, "_valid_id", also_doubt)


def _tag_rejection_candidates(split: DuplicateSplit) -> DataFrame:
    flagged = flag_duplicates(split, _fingerprint(split.doubtful), "_dropped")
    reason = F.when(
        F.col("_dropped"),
        F.coalesce(id_rejection_reason(), F.lit("duplicate_request_id")),
    )
    return flagged.withColumn("quality_reason", reason).drop(split.key, "_dropped")


def _with_request_id(requests: DataFrame) -> DataFrame:
    require_columns(requests, REQUESTS.required, "the requests")
    return requests.withColumn("request_id", request_id())


def _fingerprint(requests: DataFrame) -> Column:
    return row_fingerprint(
        [name for name in requests.columns if name in REQUESTS.columns]
    )
