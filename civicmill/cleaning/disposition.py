"""Assign a quality status and reason codes to each cleaned request."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from civicmill.cleaning.lifecycle import (
    CLOSED_AT_CHECKS,
    CREATED_AT_CHECKS,
    build_rule_conditions,
)
from civicmill.cleaning.vocabulary import STATUSES
from civicmill.functions.labels import all_matching_labels, any_of, first_matching_label

ID_REASONS = ("missing_request_id", "invalid_request_id", "duplicate_request_id")


def quality_columns_for_usable() -> dict[str, Column]:
    """Return ``quality_status`` (flagged or accepted) and ``quality_reason_codes`` for usable requests."""
    issue_rules = _quality_issue_rules()
    status = first_matching_label(
        {"flagged": any_of(issue_rules.values())}, otherwise="accepted"
    )
    return {
        "quality_status": status,
        "quality_reason_codes": all_matching_labels(issue_rules),
    }


def quality_columns_for_all() -> dict[str, Column]:
    """Return the quality columns for all requests, including quarantined ones. ID failures come from ``quality_reason``."""
    quarantine_rules = {
        reason: F.col("quality_reason") == reason for reason in ID_REASONS
    } | build_rule_conditions(CREATED_AT_CHECKS)
    issue_rules = _quality_issue_rules()
    status_rules = {
        "quarantined": any_of(quarantine_rules.values()),
        "flagged": any_of(issue_rules.values()),
    }
    return {
        "quality_status": first_matching_label(status_rules, "accepted"),
        "quality_reason_codes": all_matching_labels(quarantine_rules | issue_rules),
    }


def _quality_issue_rules() -> dict[str, Column]:
    return build_rule_conditions(CLOSED_AT_CHECKS) | {
        "unexpected_status": ~F.col("status").isin(*STATUSES),
        "missing_bbl": F.col("bbl_status") == "missing",
        "invalid_bbl": F.col("bbl_status") == "invalid",
        "unexpected_borough": F.col("borough_status") == "unexpected",
    }
