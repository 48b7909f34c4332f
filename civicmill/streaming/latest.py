"""Streaming job that maintains the current state of each request."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from civicmill.functions.times import TimestampLike
from civicmill.jobs.layout import CURRENT_REQUESTS, OutputFolder
from civicmill.plans.versions import VERSION_ORDER, get_latest_versions, screen_versions
from civicmill.sources.change_log import ChangeLog
from civicmill.streaming.feed import start_job

COLUMNS = (
    "request_id",
    "update_id",
    "published_at",
    "created_at",
    "closed_at",
    "status",
    "resolution_hours",
    "complaint_type",
    "agency",
    "borough",
    "bbl",
)


def table(output: OutputFolder) -> ChangeLog:
    """Return the table that holds the latest valid version of each request."""
    return output.change_log(CURRENT_REQUESTS, ("request_id",), VERSION_ORDER)


def start(
    feed: DataFrame,
    output: OutputFolder,
    as_of: TimestampLike,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that upserts the latest valid version of each request.

    The target table is the only state. The latest version is kept regardless of which batch it arrived
    in, so out-of-order versions, duplicates and replayed micro-batches do not affect the result.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table(output).upsert(get_latest_versions(batch_df), batch_id)

    valid_versions = screen_versions(feed, as_of).accepted.select(*COLUMNS)
    return start_job(valid_versions, write_batch, output, CURRENT_REQUESTS, interval)
