"""Queries that run the publishing jobs on the raw tables and read back the published output.

If no ``output`` folder is given, they write to a new one under ``spark.checkpoint.dir``.
"""

from pyspark.sql import DataFrame, SparkSession

from civicmill.cleaning.lots import COUNT_COLUMNS, LOT_ATTRIBUTES, LOCATION_COLUMNS
from civicmill.jobs import analyses, directory, full_run, gold, silver, stages, updates
from civicmill.jobs.layout import LOT_LOOKUP, SILVER, OutputFolder
from civicmill.operators.gates import count_rows_per_table
from civicmill.plans.gold import BASE_COLUMNS, GOLD_TABLES, build_lot_profiles
from civicmill.queries.shared import resolve_output_folder
from civicmill.settings import CITY_TIME_ZONE, FEED_AS_OF, SNAPSHOT_AS_OF
from civicmill.sources.raw import read_lots, read_requests, read_updates


def publish_request_fields(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the field-cleaning stage, with one row per valid request ID."""
    return stages.publish_request_fields(
        read_requests(spark, data_dir), resolve_output_folder(spark, output)
    ).select(
        "request_id",
        "request_id_status",
        "bbl",
        "bbl_status",
        "borough",
        "borough_status",
        "community_board",
        "community_board_status",
        "incident_zip",
        "incident_zip_status",
        "complaint_type",
        "complaint_detail",
        "agency",
        "bbl_join_eligible",
        "has_invalid_field",
    )


def publish_request_lifecycle(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the lifecycle stage, with one row per raw request that has a valid creation time."""
    folder = resolve_output_folder(spark, output)
    return stages.publish_request_lifecycle(
        read_requests(spark, data_dir), folder, SNAPSHOT_AS_OF
    ).select(
        "request_id",
        "created_at",
        "closed_at",
        "status",
        "request_year",
        "request_month",
        "resolution_hours",
        "lifecycle_quality_status",
    )


def publish_lot_lookup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the lot lookup table, with one row per valid, unique lot key."""
    lookup = stages.publish_lot_lookup(
        read_lots(spark, data_dir), resolve_output_folder(spark, output)
    )
    return lookup.select("bbl", *LOT_ATTRIBUTES)


def publish_silver(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish Silver and its quarantine tables, and return one cleaned, enriched row per usable request."""
    return _publish_silver_table(
        spark, data_dir, resolve_output_folder(spark, output)
    ).select(
        *BASE_COLUMNS,
        "complaint_detail",
        "bbl_status",
        "has_invalid_field",
        "lot_borough",
        "lot_total_units",
        "lot_number_of_buildings",
        "lot_lotarea",
        "lot_bldgarea",
    )


def localize_request_times(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish Silver from local-time exports, with zone-aware timestamps and durations and suspect times flagged."""
    raw_tables = (read_requests(spark, data_dir), read_lots(spark, data_dir))
    local_as_of = SNAPSHOT_AS_OF.replace(tzinfo=None)
    return silver.publish_silver(
        *raw_tables,
        resolve_output_folder(spark, output),
        local_as_of,
        zone=CITY_TIME_ZONE,
    )[SILVER].select(
        "request_id",
        "created_at",
        "closed_at",
        "created_clock",
        "closed_clock",
        "request_year",
        "request_month",
        "resolution_hours",
        "lifecycle_quality_status",
    )


def publish_gold(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish Silver and Gold, and return the row counts of those ten tables."""
    tables = _publish_silver_and_gold(
        spark, data_dir, resolve_output_folder(spark, output)
    )
    return count_rows_per_table({name: tables[name] for name in (SILVER, *GOLD_TABLES)})


def check_gold_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish Silver and Gold, then reconcile the Gold request totals against Silver."""
    folder = resolve_output_folder(spark, output)
    _publish_silver_and_gold(spark, data_dir, folder)
    return gold.reconcile_totals(folder.table(SILVER), folder)


def answer_five_questions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish Silver and Gold, then return the main ranking for each of the five questions."""
    folder = resolve_output_folder(spark, output)
    _publish_silver_and_gold(spark, data_dir, folder)
    return gold.answer_questions(folder)


def publish_property_directory(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish Silver, Gold and a directory of usable lots with their addresses, quality flags and Gold metrics."""
    folder = resolve_output_folder(spark, output)
    _publish_silver_and_gold(spark, data_dir, folder)
    status_columns = (f"{name}_status" for name in COUNT_COLUMNS.values())
    metric_columns = dict(directory.GOLD_METRICS.values())
    published = directory.publish_directory(folder.table(LOT_LOOKUP), folder)
    return published.select(
        "bbl",
        *LOCATION_COLUMNS.values(),
        *status_columns,
        "quality_flags",
        *metric_columns,
    )


def publish_analyses(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish Silver and eleven derived analyses and models, and return each table's row count and control total."""
    folder = resolve_output_folder(spark, output)
    _publish_silver_table(spark, data_dir, folder)
    inputs = analyses.load_published_inputs(
        folder.table(SILVER), folder.table(LOT_LOOKUP), SNAPSHOT_AS_OF
    )
    return analyses.compute_control_totals(analyses.publish_analyses(inputs, folder))


def monthly_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run a full refresh from the snapshot with the feed applied, and return demand by area and month."""
    raw_tables = (
        read_requests(spark, data_dir),
        read_updates(spark, data_dir),
        read_lots(spark, data_dir),
    )
    return full_run.refresh(
        *raw_tables, resolve_output_folder(spark, output), FEED_AS_OF
    )["demand_by_area_month"]


def upsert_silver_updates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish Silver, upsert the feed into it, and return the updated table."""
    folder = resolve_output_folder(spark, output)
    _publish_silver_table(spark, data_dir, folder)
    return _upsert_feed(spark, data_dir, folder).select(*BASE_COLUMNS, "last_update_id")


def refresh_property_profile(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish Silver and the property profiles, upsert the feed, and refresh the affected profiles."""
    folder = resolve_output_folder(spark, output)
    requests = _publish_silver_table(spark, data_dir, folder)
    folder.table("property_profile").overwrite(build_lot_profiles(requests))
    _upsert_feed(spark, data_dir, folder)
    return updates.refresh_profiles(silver=folder, gold=folder)


def _publish_silver_table(
    spark: SparkSession, data_dir: str, folder: OutputFolder
) -> DataFrame:
    requests = read_requests(spark, data_dir)
    lots = read_lots(spark, data_dir)
    return silver.publish_silver(requests, lots, folder, SNAPSHOT_AS_OF)[SILVER]


def _publish_silver_and_gold(
    spark: SparkSession, data_dir: str, folder: OutputFolder
) -> dict[str, DataFrame]:
    return {SILVER: _publish_silver_table(spark, data_dir, folder)} | gold.publish_gold(
        folder.table(SILVER), folder
    )


def _upsert_feed(spark: SparkSession, data_dir: str, folder: OutputFolder) -> DataFrame:
    return updates.upsert_silver(
        read_updates(spark, data_dir), read_lots(spark, data_dir), folder, FEED_AS_OF
    )
