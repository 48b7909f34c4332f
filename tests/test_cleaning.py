"""Table-driven tests for the cleaning rules. Inputs are synthetic, and many are deliberately corrupted."""

from datetime import datetime, timedelta
from itertools import product

import pytest
from pyspark.sql import functions as F

from civicmill.cleaning.lifecycle import clean_lifecycle, has_valid_created_at
from civicmill.cleaning.lots import clean_lots, land_use_name, unit_band
from civicmill.cleaning.request_fields import clean_request_fields
from civicmill.functions.times import parse_timestamp
from civicmill.operators.gates import QualityGateError
from civicmill.plans.screening import created_at_rejection_reason
from civicmill.settings import SNAPSHOT_AS_OF
from civicmill.sources.raw import read_lots, read_requests
from tests.building import (
    CREATED_AT,
    format_export_time,
    make_dataframe,
    lot,
    raw_lots,
    raw_requests,
    raw_versions,
    request,
    make_version,
)
from tests.comparing import assert_same_rows, collect_records, collect_sorted_tuples

EVENING_TIMESTAMP = datetime(2021, 3, 4, 17, 6, 7)

# Source column -> (output columns, {input value: expected output values}).
REQUEST_CASES = {
    "unique_key": (
        ["request_id", "request_id_status", "has_invalid_field"],
        {
            " 042 ": ("042", "valid", False),
            None: (None, "missing", False),
            "  ": ("", "missing", False),
            "4x": ("4x", "invalid", True),
            "42\n": ("42\n", "invalid", True),
            "４２": ("４２", "invalid", True),
        },
    ),
    "bbl": (
        ["bbl", "bbl_status", "bbl_join_eligible", "has_invalid_field"],
        {
            " 3085911500": ("3085911500", "valid", True, False),
            "0000000000": (None, "invalid", False, True),
            "6000000001": (None, "invalid", False, True),
            "24": (None, "invalid", False, True),
            "\t": (None, "invalid", False, True),
            "  ": (None, "missing", False, False),
            None: (None, "missing", False, False),
        },
    ),
    "borough": (
        ["borough", "borough_status", "has_invalid_field"],
        {
            "Brooklyn ": ("BROOKLYN", "valid", False),
            "Unspecified": ("UNSPECIFIED", "unspecified", False),
            "Precinct 112": ("PRECINCT 112", "unexpected", True),
            "": (None, "missing", False),
        },
    ),
    "community_board": (
        ["community_board", "community_board_status", "has_invalid_field"],
        {
            "12 bronx": ("12 BRONX", "valid", False),
            "03 STATEN ISLAND": ("03 STATEN ISLAND", "valid", False),
            "13 BRONX": ("13 BRONX", "invalid_number", True),
            "00 BRONX": ("00 BRONX", "invalid_number", True),
            "64 MANHATTAN": ("64 MANHATTAN", "special_area", False),
            "64 QUEENS": ("64 QUEENS", "invalid_number", True),
            "Unspecified QUEENS": (None, "unspecified", False),
            "1 BRONX": (None, "unexpected", True),
            " ": (None, "missing", False),
        },
    ),
    "incident_zip": (
        ["incident_zip", "incident_zip_status", "has_invalid_field"],
        {
            "00083": ("00083", "valid", False),
            "10001-1234": (None, "invalid_format", True),
            None: (None, "missing", False),
        },
    ),
    "problem": (
        ["complaint_type"],
        {
            "HEAT/HOT WATER": ("Heat/hot Water",),
            " élan  CAFÉ\tBAR": ("Élan  Café\tbar",),
            "N/A": ("N/a",),
            "": (None,),
        },
    ),
    "problem_detail": (
        ["complaint_detail"],
        {" n/a": (None,), "LOUD-MUSIC": ("Loud-music",)},
    ),
    "agency": (["agency"], {" pärks": ("PÄRKS",), " ": (None,)}),
    "status": (
        ["status_raw", "status", "is_closed_status"],
        {
            " CLOSED\t": ("CLOSED\t", "Closed", True),
            "in  progress": ("in  progress", "In Progress", False),
            "on\nHold": ("on\nHold", "on Hold", False),
            "\t": ("\t", None, False),
        },
    ),
    "created_date": (
        ["created_at", "lifecycle_quality_status"],
        {
            "03/04/2021 05:06:07 PM": (EVENING_TIMESTAMP, "ok"),
            " 3/4/2021 5:06:07 pm": (EVENING_TIMESTAMP, "ok"),
            "2021-03-04 17:06:07": (EVENING_TIMESTAMP, "ok"),
            "2021-03-04t17:06:07": (EVENING_TIMESTAMP, "ok"),
            "01/01/1900 12:00:00 AM": (datetime(1900, 1, 1), "ok"),
            "02/29/2024 12:00:00 PM": (datetime(2024, 2, 29, 12), "ok"),
            "10/12/2026 11:59:59 PM": (datetime(2026, 10, 12, 23, 59, 59), "ok"),
            "10/13/2026 12:00:00 AM": (datetime(2026, 10, 13), "future_created_at"),
            "12/31/1899 11:59:59 PM": (None, "created_at_before_1900"),
            "02/29/1200 01:00:00 AM": (None, "created_at_before_1900"),
            "02/29/1500 01:00:00 AM": (None, "invalid_created_at"),
            "1500-02-29 01:00:00": (None, "invalid_created_at"),
            "02/30/2021 05:06:07 PM": (None, "invalid_created_at"),
            "03/04/2021 00:06:07 AM": (None, "invalid_created_at"),
            "03/04/2021 13:06:07 PM": (None, "invalid_created_at"),
            "2021-03-04 24:00:00": (None, "invalid_created_at"),
            "2021-03-04 23:59:60": (None, "invalid_created_at"),
            "2021-03-04T17:06:07.000": (None, "invalid_created_at"),
            "2021-03-04T17:06:07Z": (None, "invalid_created_at"),
            "2021-03-04": (None, "invalid_created_at"),
            " ": (None, "missing_created_at"),
        },
    ),
}

LOT_CASES = {
    "bbl": (
        ["bbl", "bbl_status"],
        {"1000010001 ": ("1000010001", "valid"), "24": (None, "invalid")},
    ),
    "borough": (["borough"], {"bk ": ("BROOKLYN",), "XX": (None,), None: (None,)}),
    "landuse": (
        ["land_use", "land_use_status"],
        {
            " 11": ("11", "valid"),
            "01": (None, "invalid"),
            "12": (None, "invalid"),
            "": (None, "missing"),
        },
    ),
    "bldgclass": (
        ["building_class", "building_class_status"],
        {"a1": ("A1", "present"), " ": (None, "missing")},
    ),
    "unitsres": (
        ["residential_units"],
        {
            "1,614": (1614,),
            "0": (0,),
            "-3": (-3,),
            "+3": (3,),
            "1.5": (None,),
            "3\t": (None,),
            "9" * 20: (None,),
        },
    ),
    "bldgarea": (
        ["bldgarea", "bldgarea_status"],
        {
            "24,000,000": (24_000_000, "valid"),
            "1,2": (12, "valid"),
            "-5": (None, "invalid"),
            "": (None, "missing"),
        },
    ),
    "yearbuilt": (
        ["yearbuilt", "yearbuilt_status"],
        {
            "9999": (9999, "valid"),
            "0": (None, "missing"),
            "0000": (None, "missing"),
            "985": (None, "invalid"),
        },
    ),
}


def export_time_after_creation(**offset: float) -> str:
    return format_export_time(CREATED_AT + timedelta(**offset))


def clean_requests(requests):
    return clean_request_fields(clean_lifecycle(requests, SNAPSHOT_AS_OF))


@pytest.mark.parametrize("source", REQUEST_CASES)
def test_cleans_request_field(spark, source):
    columns, cases = REQUEST_CASES[source]
    requests = raw_requests(
        spark, [request(1, hours=None, **{source: text}) for text in cases]
    )
    actual = [
        tuple(row.values())
        for row in collect_records(clean_requests(requests).select(*columns))
    ]
    assert dict(zip(cases, actual, strict=True)) == cases


@pytest.mark.parametrize("source", LOT_CASES)
def test_cleans_lot_field(spark, source):
    columns, cases = LOT_CASES[source]
    lots = raw_lots(spark, [lot(None, **{source: text}) for text in cases])
    actual = [
        tuple(row.values())
        for row in collect_records(clean_lots(lots).select(*columns))
    ]
    assert dict(zip(cases, actual, strict=True)) == cases


@pytest.mark.parametrize(
    ("status", "closed", "quality", "consistency", "hours"),
    [
        ("Closed", export_time_after_creation(minutes=90), "ok", "consistent", 1.5),
        ("Closed", export_time_after_creation(seconds=0), "ok", "consistent", None),
        ("Closed", export_time_after_creation(seconds=17), "ok", "consistent", 0.0),
        ("Closed", export_time_after_creation(seconds=3618), "ok", "consistent", 1.01),
        ("Open", None, "ok", "consistent", None),
        (
            "Closed",
            export_time_after_creation(hours=-1),
            "closed_before_created",
            "consistent",
            None,
        ),
        (
            "In Progress",
            "12/31/1899 07:00:00 PM",
            "closed_at_before_1900",
            "closed_at_before_1900",
            None,
        ),
        ("Closed", "soon", "invalid_closed_at", "invalid_closed_date", None),
        (
            "Closed",
            "03/01/2033 01:00:00 AM",
            "future_closed_at",
            "future_closed_at",
            None,
        ),
        (
            None,
            export_time_after_creation(hours=1),
            "missing_status",
            "missing_status",
            None,
        ),
        (None, "soon", "invalid_closed_at", "missing_status", None),
        (
            "Closed",
            None,
            "closed_status_missing_closed_date",
            "closed_status_missing_closed_date",
            None,
        ),
        (
            "Pending",
            export_time_after_creation(hours=1),
            "non_closed_status_has_closed_date",
            "non_closed_status_has_closed_date",
            None,
        ),
    ],
)
def test_lifecycle_labels_and_resolution_hours(
    spark, status, closed, quality, consistency, hours
):
    cleaned = clean_lifecycle(
        raw_requests(spark, [request(1, status=status, closed_date=closed)]),
        SNAPSHOT_AS_OF,
    )
    columns = [
        "lifecycle_quality_status",
        "status_date_consistency",
        "resolution_hours",
    ]
    assert collect_sorted_tuples(cleaned, *columns) == [(quality, consistency, hours)]


def test_parse_timestamp_matches_python_strptime(spark):
    def parse_with_strptime(text: str) -> datetime | None:
        try:
            return datetime.strptime(
                text, "%m/%d/%Y %I:%M:%S %p" if "/" in text else "%Y-%m-%d %H:%M:%S"
            )
        except ValueError:
            return None

    date_parts = product(
        [0, 1, 1500, 1582, 1900, 2000, 2023, 9999],
        range(14),
        [0, 1, 10, 28, 29, 30, 31, 32],
    )
    timestamp_parts = [
        *((*parts, 1, 0) for parts in date_parts),
        *product([2021], [3], [14], range(26), [0, 59, 60]),
    ]
    templates = [
        "{1:02}/{2:02}/{0:04} {3:02}:{4:02}:07 AM",
        "{1:02}/{2:02}/{0:04} {3:02}:06:{4:02} pm",
        "{1}/{2}/{0:04} {3}:{4:02}:07 PM",
        "{0:04}-{1:02}-{2:02} {3:02}:{4:02}:00",
    ]
    texts = {
        template.format(*parts) for template in templates for parts in timestamp_parts
    }
    parsed = make_dataframe(
        spark, "text string", [(text,) for text in texts]
    ).withColumn("time", parse_timestamp(F.col("text")))
    assert dict(collect_sorted_tuples(parsed)) == {
        text: parse_with_strptime(text) for text in texts
    }


def test_raw_and_cleaned_requests_agree_on_created_at_validity(spark, odd_data):
    cleaned = clean_lifecycle(read_requests(spark, odd_data), SNAPSHOT_AS_OF)
    assert cleaned.filter(
        has_valid_created_at(SNAPSHOT_AS_OF) != created_at_rejection_reason().isNull()
    ).isEmpty()


def test_clean_lifecycle_supports_per_row_as_of_time(spark):
    record = request(1, datetime(2026, 10, 15), hours=None)
    cleaned = clean_lifecycle(
        raw_versions(spark, [make_version(1, 1, record), make_version(2, 2, record)]),
        "published_at",
    )
    assert collect_sorted_tuples(cleaned, "update_id", "created_at_is_future") == [
        (1, True),
        (2, False),
    ]


def test_unit_bands(spark):
    bands = {
        None: "unknown",
        -3: "1-2",
        0: "0 (non-res)",
        2: "1-2",
        3: "3-10",
        10: "3-10",
        50: "11-50",
        51: "51+",
    }
    units = make_dataframe(spark, "units long", [(count,) for count in bands])
    assert (
        dict(collect_sorted_tuples(units.withColumn("band", unit_band("units"))))
        == bands
    )


def test_land_use_names(spark):
    names = {"1": "One & two family", "11": "Vacant land", "UNKNOWN": None, None: None}
    codes = make_dataframe(spark, "code string", [(code,) for code in names])
    assert (
        dict(collect_sorted_tuples(codes.withColumn("name", land_use_name("code"))))
        == names
    )


@pytest.mark.parametrize(
    ("read", "clean"), [(read_requests, clean_requests), (read_lots, clean_lots)]
)
def test_cleaning_is_idempotent(spark, odd_data, read, clean):
    cleaned = clean(read(spark, odd_data))
    assert_same_rows(clean(cleaned), cleaned)


def test_missing_optional_columns_default_to_null(spark):
    requests = raw_requests(spark, [request(1)]).drop(
        "due_date", "resolution_action_updated_date"
    )
    lots = raw_lots(spark, [lot(None)]).drop("resarea", "comarea")
    assert collect_sorted_tuples(
        clean_requests(requests), "due_at", "resolution_action_updated_at"
    ) == [(None, None)]
    assert collect_sorted_tuples(
        clean_lots(lots), "residential_area_sqft", "commercial_area_sqft"
    ) == [(None, None)]


def test_error_lists_missing_required_columns(spark):
    with pytest.raises(QualityGateError, match="closed_date, status"):
        clean_requests(raw_requests(spark, []).drop("status", "closed_date"))
    with pytest.raises(QualityGateError, match="landuse, yearbuilt"):
        clean_lots(raw_lots(spark, []).drop("yearbuilt", "landuse"))
