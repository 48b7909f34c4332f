"""Builders for small raw test tables. All records are synthetic."""

from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from civicmill.plans.screening import get_usable_lots, get_usable_requests
from civicmill.settings import SNAPSHOT_AS_OF
from civicmill.sources.schemas import FEED_SCHEMA, LOTS, REQUESTS

CREATED_AT = datetime(2021, 3, 4, 10)
FEED_START = datetime(2026, 10, 13, tzinfo=UTC)
LOT_A = "2000010001"
LOT_B = "2000010002"
LOT_C = "2000010003"


def format_export_time(timestamp: datetime) -> str:
    return timestamp.strftime("%m/%d/%Y %I:%M:%S %p")


def request(
    key: int | str | None,
    created: datetime = CREATED_AT,
    hours: float | None = 1,
    **changes: str | None
) -> dict:
    """Build a valid request closed after ``hours`` (open if None), with ``changes`` as field overrides."""
    record = {
        "unique_key": None if key is None else str(key),
        "created_date": format_export_time(created),
        "closed_date": (
            None
            if hours is None
            else format_export_time(created + timedelta(hours=hours))
        ),
        "status": "Open" if hours is None else "Closed",
        "agency": "ROADS",
        "problem": "Pothole",
        "problem_detail": "Deep",
        "incident_zip": "10451",
        "community_board": "01 BRONX",
        "borough": "BRONX",
        "bbl": LOT_A,
    }
    return record | changes


def lot(key: str | None, **changes: str | None) -> dict:
    """Build a valid lot, with ``changes`` as field overrides."""
    record = {
        "bbl": key,
        "borough": "BX",
        "landuse": "1",
        "bldgclass": "A1",
        "unitsres": "2",
        "unitstotal": "2",
        "numbldgs": "1",
        "lotarea": "2,000",
        "bldgarea": "1,500",
        "yearbuilt": "1926",
    }
    return record | changes


def make_version(update_id: int, day_offset: int, record: dict) -> dict:
    """Build a version of the request published ``day_offset`` days after the feed starts."""
    return {
        "update_id": update_id,
        "published_at": FEED_START + timedelta(days=day_offset),
        **record,
    }


def numbered(records: Iterable[dict]) -> list[dict]:
    """Return the requests with sequential IDs starting at 1."""
    return [
        record | {"unique_key": str(request_id)}
        for request_id, record in enumerate(records, 1)
    ]


def make_dataframe(
    spark: SparkSession, schema: str | StructType, rows: Iterable[dict | tuple]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_make_arrow_table(schema, rows), schema)


def raw_requests(spark: SparkSession, records: Iterable[dict]) -> DataFrame:
    return make_dataframe(spark, REQUESTS.schema, records)


def raw_lots(spark: SparkSession, records: Iterable[dict]) -> DataFrame:
    return make_dataframe(spark, LOTS.schema, records)


def raw_versions(spark: SparkSession, records: Iterable[dict]) -> DataFrame:
    return make_dataframe(spark, FEED_SCHEMA, records)


def cleaned_requests(spark: SparkSession, records: Iterable[dict]) -> DataFrame:
    return get_usable_requests(raw_requests(spark, records), SNAPSHOT_AS_OF)


def cleaned_lots(spark: SparkSession, records: Iterable[dict]) -> DataFrame:
    return get_usable_lots(raw_lots(spark, records))


def write_parquet(path: Path, schema: StructType, rows: Iterable[dict]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_make_arrow_table(schema, rows), path)
    return str(path)


def _make_arrow_table(schema: StructType, rows: Iterable[dict | tuple]) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))
