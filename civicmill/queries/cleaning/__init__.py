"""Row-level cleaning queries. Unless stated otherwise, each returns one row per raw row."""

from pyspark.sql import DataFrame, SparkSession

from civicmill.cleaning.lifecycle import (
    OPTIONAL_TIMESTAMP_COLUMNS,
    STATUS_FLAGS,
    TIMESTAMP_FLAGS,
    clean_lifecycle,
)
from civicmill.cleaning.lots import (
    COUNT_COLUMNS,
    OPTIONAL_AREA_COLUMNS,
    clean_lots,
    land_use_name,
    unit_band,
)
from civicmill.cleaning.request_fields import clean_request_fields, request_id
from civicmill.queries.shared import compute_silver_requests, load_usable_lots
from civicmill.settings import SNAPSHOT_AS_OF
from civicmill.sources.raw import read_lots, read_requests


def clean_request_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's ID and lot key, with validation statuses and lot join eligibility."""
    return _fields(spark, data_dir).select(
        "request_id",
        "request_id_status",
        *_field_column_names("bbl"),
        "bbl_join_eligible",
    )


def clean_request_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's cleaned borough and ZIP code, with raw values and validation statuses."""
    return _fields(spark, data_dir).select(
        "request_id",
        *_field_column_names("borough"),
        *_field_column_names("incident_zip"),
    )


def clean_community_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's community board, flagging special areas and invalid board numbers."""
    return _fields(spark, data_dir).select(
        "request_id", *_field_column_names("community_board")
    )


def clean_request_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each request's complaint type, detail and agency without merging categories."""
    return _fields(spark, data_dir).select(
        "request_id",
        "complaint_type_raw",
        "complaint_type",
        "complaint_detail_raw",
        "complaint_detail",
        "agency_raw",
        "agency",
    )


def parse_request_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse creation and closing times, flagging missing, unparseable, too old, future or out-of-order values."""
    return _load_cleaned_lifecycle(spark, data_dir).select(
        "request_id", "created_at", "closed_at", *TIMESTAMP_FLAGS
    )


def status_date_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's normalized status and whether it conflicts with the closing date."""
    return _load_cleaned_lifecycle(spark, data_dir).select(
        "request_id", "status_raw", "status", *STATUS_FLAGS, "status_date_consistency"
    )


def clean_lot_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lot's key, borough, land use and building class, with raw values and validation statuses."""
    return clean_lots(read_lots(spark, data_dir)).select(
        *_field_column_names("bbl"),
        "borough_raw",
        "borough",
        *_field_column_names("land_use"),
        *_field_column_names("building_class"),
    )


def clean_lot_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each lot's counts, areas and construction year as numbers, with validation statuses."""
    return clean_lots(read_lots(spark, data_dir)).select(
        "bbl",
        *COUNT_COLUMNS.values(),
        "lotarea",
        "lotarea_status",
        "bldgarea",
        "bldgarea_status",
        "yearbuilt",
        "yearbuilt_status",
    )


def label_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each usable lot with its land use name and residential unit band."""
    return load_usable_lots(spark, data_dir).select(
        "bbl",
        "land_use",
        land_use_name("land_use").alias("land_use_name"),
        "residential_units",
        unit_band("residential_units").alias("unit_band"),
    )


def select_optional_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each Silver request's closed flag, due and last-action times, and lot areas by use."""
    return compute_silver_requests(
        spark, data_dir, *OPTIONAL_AREA_COLUMNS.values()
    ).select(
        "request_id",
        "is_closed_status",
        *OPTIONAL_TIMESTAMP_COLUMNS.values(),
        *OPTIONAL_AREA_COLUMNS.values(),
    )


def _fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_request_fields(read_requests(spark, data_dir))


def _load_cleaned_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_lifecycle(
        read_requests(spark, data_dir).withColumn("request_id", request_id()),
        SNAPSHOT_AS_OF,
    )


def _field_column_names(field: str) -> tuple[str, str, str]:
    return f"{field}_raw", field, f"{field}_status"
