"""Tests for Silver validation and enrichment."""

import json
from dataclasses import replace
from hashlib import sha256

import pytest

from civicmill.operators.gates import QualityGateError, enforce_counts
from civicmill.plans import quality
from civicmill.plans.screening import (
    clean_usable_requests,
    screen_lots,
    screen_request_ids,
    screen_requests,
)
from civicmill.plans.silver import (
    PUBLISHING_CHECKS,
    build_silver,
    lot_lookup,
    match_detail,
)
from civicmill.queries.profiles import profile_drilldown
from civicmill.queries.quality import check_silver_gates
from civicmill.settings import SNAPSHOT_AS_OF
from civicmill.sources.schemas import REQUESTS
from tests.building import (
    LOT_A,
    LOT_B,
    LOT_C,
    cleaned_requests,
    lot,
    numbered,
    raw_lots,
    raw_requests,
    request,
)
from tests.comparing import assert_same_rows, collect_sorted_tuples


def fingerprint(record: dict) -> str:
    non_null_fields = {
        name: value for name, value in record.items() if value is not None
    }
    return sha256(
        json.dumps(
            non_null_fields, sort_keys=True, separators=(",", ":"), ensure_ascii=False
        ).encode()
    ).hexdigest()


def test_accepts_one_record_per_valid_request_id(spark):
    request_ids = [None, "", "x", "x", "1", "1", " 1", "2", "02"]
    accepted_df, rejected_df = screen_request_ids(
        raw_requests(spark, map(request, request_ids))
    )
    assert collect_sorted_tuples(accepted_df, "request_id") == [("02",), ("1",), ("2",)]
    assert collect_sorted_tuples(rejected_df, "request_id", "quality_reason") == [
        (None, "missing_request_id"),
        ("", "missing_request_id"),
        *[("1", "duplicate_request_id")] * 2,
        *[("x", "invalid_request_id")] * 2,
    ]


@pytest.mark.parametrize("step", [1, -1])
def test_deduplication_keeps_lowest_fingerprint_regardless_of_input_order(spark, step):
    duplicates = [request(1, landmark=f'café "{i}"\n', city=None) for i in range(20)]
    expected_landmark = min(duplicates, key=fingerprint)["landmark"]
    assert collect_sorted_tuples(
        cleaned_requests(spark, duplicates[::step]), "landmark"
    ) == [(expected_landmark,)]
    assert collect_sorted_tuples(
        screen_request_ids(raw_requests(spark, duplicates[::step])).accepted, "landmark"
    ) == [(expected_landmark,)]


def test_drops_request_id_when_deduplicated_record_has_invalid_date(spark):
    valid_record = request(1)
    invalid_record = min(
        (request(1, created_date=f"day {i}", status=" CLOSED") for i in range(50)),
        key=fingerprint,
    )
    assert fingerprint(invalid_record) < fingerprint(valid_record)
    result = screen_requests(
        raw_requests(spark, [valid_record, invalid_record]), SNAPSHOT_AS_OF
    )
    assert clean_usable_requests(result.usable, SNAPSHOT_AS_OF).isEmpty()
    assert collect_sorted_tuples(result.rejected_dates, "quality_reason") == [
        ("invalid_created_at",)
    ]
    assert_same_rows(
        result.rejected_dates.select(*REQUESTS.columns),
        raw_requests(spark, [invalid_record]),
    )
    assert_same_rows(
        result.rejected_ids.select(*REQUESTS.columns),
        raw_requests(spark, [valid_record]),
    )


def test_rejects_all_lots_with_duplicate_bbl(spark):
    accepted_df, rejected_df = screen_lots(
        raw_lots(spark, map(lot, [LOT_A, f" {LOT_A}", LOT_B, None, "24", "24"]))
    )
    assert collect_sorted_tuples(accepted_df, "bbl") == [(LOT_B,)]
    assert collect_sorted_tuples(rejected_df, "quality_reason") == [
        *[("duplicate_bbl",)] * 2,
        *[("invalid",)] * 2,
        ("missing",),
    ]


def test_lot_enrichment_preserves_matched_and_unmatched_requests(spark, either_join):
    requests_df = raw_requests(
        spark,
        numbered(request(0, bbl=bbl) for bbl in [LOT_A, LOT_B, LOT_C, None, "24"]),
    )
    silver_df = build_silver(
        requests_df, raw_lots(spark, map(lot, [LOT_A, LOT_A, LOT_B])), SNAPSHOT_AS_OF
    ).requests
    assert collect_sorted_tuples(
        silver_df.select(
            "request_id", "lot_match_status", match_detail(), "lot_lotarea"
        )
    ) == [
        ("1", "unmatched", "unmatched_valid_bbl", None),
        ("2", "matched", "matched", 2000),
        ("3", "unmatched", "unmatched_valid_bbl", None),
        ("4", "unmatched", "missing_bbl", None),
        ("5", "unmatched", "invalid_bbl", None),
    ]


def test_publishing_checks_detect_join_fanout(spark):
    silver = build_silver(
        raw_requests(spark, [request(1)]), raw_lots(spark, [lot(LOT_A)]), SNAPSHOT_AS_OF
    )
    duplicated_lookup_df = lot_lookup(silver.lots.accepted.union(silver.lots.accepted))
    invalid_silver = replace(silver, lookup=duplicated_lookup_df)
    with pytest.raises(
        QualityGateError,
        match="enrichment_keeps_rows, expected=1, actual=2.*request_ids_unique",
    ):
        enforce_counts(invalid_silver.counts(), PUBLISHING_CHECKS)


def test_strict_checks_fail_on_duplicate_raw_ids(spark, odd_data):
    with pytest.raises(QualityGateError, match="raw_ids_unique"):
        check_silver_gates(spark, odd_data, strict=True)


def test_quality_classification_lists_all_reason_codes(spark):
    requests = [
        request(1),
        request(2, bbl=None, status="Escalated"),
        request("x", created_date=None, borough="Moon"),
    ]
    classified_df = quality.classify_requests(
        raw_requests(spark, requests), SNAPSHOT_AS_OF
    )
    assert collect_sorted_tuples(
        classified_df, "request_id", "quality_status", "quality_reason_codes"
    ) == [
        ("1", "accepted", ()),
        (
            "2",
            "flagged",
            ("missing_bbl", "non_closed_status_has_closed_date", "unexpected_status"),
        ),
        (
            "x",
            "quarantined",
            ("invalid_request_id", "missing_created_at", "unexpected_borough"),
        ),
    ]


def test_drilldown_by_id_returns_all_duplicates(spark, odd_data):
    keys = collect_sorted_tuples(
        profile_drilldown(spark, odd_data, ids=["7"]), "unique_key"
    )
    assert len(keys) > 300
    assert set(keys) == {("7",), (" 7",)}
