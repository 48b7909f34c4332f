"""Clean and validate request keys, location fields and categories."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicmill.cleaning import vocabulary
from civicmill.functions.labels import any_of, first_matching_label, validation_status
from civicmill.functions.text import (
    is_blank,
    is_placeholder,
    keep_matching,
    is_full_match,
    title_case,
    upper_case,
)
from civicmill.operators.columns import derive_columns, preserve_raw_columns
from civicmill.operators.gates import require_columns

# Source column -> column that preserves its raw value.
RAW_FIELDS = {
    "bbl": "bbl_raw",
    "borough": "borough_raw",
    "community_board": "community_board_raw",
    "incident_zip": "incident_zip_raw",
    "problem": "complaint_type_raw",
    "problem_detail": "complaint_detail_raw",
    "agency": "agency_raw",
}

# Statuses that indicate an invalid value, as opposed to a missing or unspecified one.
INVALID_STATUSES = {
    "request_id_status": ("invalid",),
    "bbl_status": ("invalid",),
    "borough_status": ("unexpected",),
    "community_board_status": ("invalid_number", "unexpected"),
    "incident_zip_status": ("invalid_format",),
}


def clean_request_fields(requests: DataFrame) -> DataFrame:
    """Normalize the ID, lot key, borough, community board, ZIP code, complaint type and detail, and agency.

    Only formatting is normalized; values are not corrected or merged. Malformed lot keys and ZIP codes
    become null, while invalid IDs, unknown boroughs and out-of-range board numbers are retained.
    """
    require_columns(requests, ["unique_key", *RAW_FIELDS], "the requests")
    return derive_columns(preserve_raw_columns(requests, RAW_FIELDS), _field_rules())


def clean_lot_key(requests: DataFrame) -> DataFrame:
    """Clean only ``bbl``, the join key to the lots table."""
    return preserve_raw_columns(requests, {"bbl": "bbl_raw"}).withColumn(
        "bbl", parse_lot_key("bbl_raw")
    )


def request_id() -> Column:
    """Return the trimmed ID of a raw request without validating it."""
    return F.trim("unique_key")


def has_valid_id() -> Column:
    """Return whether a raw request's ID consists only of digits."""
    return is_full_match(request_id(), vocabulary.REQUEST_ID_PATTERN)


def parse_lot_key(column: str) -> Column:
    """Return the trimmed lot key, or null if it is malformed."""
    return keep_matching(F.trim(column), vocabulary.LOT_KEY_PATTERN)


@cache
def _field_rules() -> tuple[dict[str, Column], ...]:
    cleaned_columns = {
        "request_id": request_id(),
        "bbl": parse_lot_key("bbl_raw"),
        "borough": upper_case("borough_raw"),
        "community_board": keep_matching(
            upper_case("community_board_raw"), vocabulary.BOARD_PATTERN
        ),
        "incident_zip": keep_matching(
            F.trim("incident_zip_raw"), vocabulary.ZIP_CODE_PATTERN
        ),
        "complaint_type": title_case("complaint_type_raw"),
        "complaint_detail": F.when(
            ~is_placeholder("complaint_detail_raw"), title_case("complaint_detail_raw")
        ),
        "agency": upper_case("agency_raw"),
    }
    status_columns = {
        "request_id_status": first_matching_label(
            {"missing": is_blank("unique_key"), "valid": has_valid_id()}, "invalid"
        ),
        "bbl_status": validation_status("bbl_raw", "bbl"),
        "borough_status": _borough_status(),
        "community_board_status": _board_status(),
        "incident_zip_status": validation_status(
            "incident_zip_raw", "incident_zip", invalid="invalid_format"
        ),
    }
    flag_columns = {
        "bbl_join_eligible": F.isnotnull("bbl"),
        "has_invalid_field": any_of(
            F.col(name).isin(*invalid_statuses)
            for name, invalid_statuses in INVALID_STATUSES.items()
        ),
    }
    return cleaned_columns, status_columns, flag_columns


def _borough_status() -> Column:
    borough = F.col("borough")
    rules = {
        "missing": borough.isNull(),
        "unspecified": borough == vocabulary.UNSPECIFIED,
        "valid": borough.isin(*vocabulary.BOROUGHS),
    }
    return first_matching_label(rules, otherwise="unexpected")


def _board_status() -> Column:
    board = F.col("community_board")
    valid_boards = [
        f"{n:02} {borough}"
        for borough, count in vocabulary.BOARD_COUNTS.items()
        for n in range(1, count + 1)
    ]
    special_areas = [
        f"{n:02} {borough}"
        for borough, numbers in vocabulary.SPECIAL_AREAS.items()
        for n in numbers
    ]
    rules = {
        "valid": board.isin(valid_boards),
        "special_area": board.isin(special_areas),
        "invalid_number": board.isNotNull(),
        "missing": is_blank("community_board_raw"),
        "unspecified": F.upper("community_board_raw").contains(vocabulary.UNSPECIFIED),
    }
    return first_matching_label(rules, otherwise="unexpected")
