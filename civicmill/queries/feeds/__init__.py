"""Queries over the request version feed.

Streaming queries run until all available input is processed, then return the output table. When
rerun with the same ``output`` folder, they resume from their checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicmill.jobs.layout import ACCEPTED_VERSIONS, REJECTED_VERSIONS
from civicmill.operators.columns import union_all
from civicmill.plans import versions
from civicmill.queries.shared import resolve_output_folder, load_usable_requests
from civicmill.settings import FEED_AS_OF, SNAPSHOT_AS_OF
from civicmill.sources.raw import feed_path, read_lots, read_requests, read_updates
from civicmill.streaming import daily_demand, latest, repeat_alerts, validation
from civicmill.streaming.feed import read_feed


def request_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status intervals of each request."""
    return versions.build_status_history(read_updates(spark, data_dir))


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the Silver requests that the monthly refresh will add, remove or change."""
    snapshot = read_requests(spark, data_dir)
    return versions.compute_snapshot_diff(
        snapshot, SNAPSHOT_AS_OF, read_updates(spark, data_dir), FEED_AS_OF
    )


def stream_validate_requests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return one row per version: cleaned and enriched if accepted, otherwise with its rejection reason."""
    folder = resolve_output_folder(spark, output)
    validation.start(
        _load_feed(spark, data_dir), read_lots(spark, data_dir), folder, FEED_AS_OF
    ).awaitTermination()
    rejected = (
        folder.table(REJECTED_VERSIONS)
        .read()
        .select(
            "update_id", "request_id", F.lit(False).alias("accepted"), "quality_reason"
        )
    )
    accepted = (
        folder.table(ACCEPTED_VERSIONS)
        .read()
        .select(
            "update_id",
            "request_id",
            F.lit(True).alias("accepted"),
            "created_at",
            "status",
            "resolution_hours",
            "lifecycle_quality_status",
            "complaint_type",
            "agency",
            "borough",
            "bbl",
            "lot_match_status",
            "lot_land_use",
        )
    )
    return union_all([rejected, accepted])


def stream_latest_requests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the current state of each request from its latest usable version."""
    folder = resolve_output_folder(spark, output)
    latest.start(_load_feed(spark, data_dir), folder, FEED_AS_OF).awaitTermination()
    return latest.table(folder).read()


def stream_daily_demand(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count distinct requests by creation date, borough and complaint type."""
    folder = resolve_output_folder(spark, output)
    daily_demand.start(
        _load_feed(spark, data_dir), folder, FEED_AS_OF
    ).awaitTermination()
    return daily_demand.table(folder).read()


def stream_repeat_problems(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the problems that reached the repeat threshold as a result of the feed."""
    folder = resolve_output_folder(spark, output)
    history = load_usable_requests(spark, data_dir)
    lots = read_lots(spark, data_dir)
    repeat_alerts.start(
        _load_feed(spark, data_dir), history, lots, folder, FEED_AS_OF
    ).awaitTermination()
    return repeat_alerts.table(folder).read()


def _load_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, feed_path(data_dir))
