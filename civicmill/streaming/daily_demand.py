"""Streaming request counts by creation date, borough and complaint type."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from civicmill.functions.times import TimestampLike, utc_date
from civicmill.jobs.layout import DAILY_DEMAND, OutputFolder
from civicmill.operators.duplicates import deduplicate_stream
from civicmill.plans.versions import screen_versions
from civicmill.sources.change_log import ChangeLog
from civicmill.streaming.feed import start_job

GROUP_KEYS = ("request_date", "borough", "complaint_type")


def table(output: OutputFolder) -> ChangeLog:
    """Return the change log that holds ``total_requests`` for each group."""
    return output.change_log(DAILY_DEMAND, GROUP_KEYS)


def start(
    feed: DataFrame,
    output: OutputFolder,
    as_of: TimestampLike,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that counts each request once in every group containing one of its valid versions.

    Running totals are kept in the state store. Each micro-batch upserts the new totals of the changed
    groups rather than increments, so a replay cannot double count.
    """
    valid_versions = screen_versions(feed, as_of).accepted
    request_groups = valid_versions.withColumn(
        "request_date", utc_date("created_at")
    ).select("request_id", *GROUP_KEYS)
    totals = (
        deduplicate_stream(request_groups, request_groups.columns)
        .groupBy(*GROUP_KEYS)
        .agg(F.count("*").alias("total_requests"))
    )
    return start_job(
        totals,
        table(output).upsert,
        output,
        DAILY_DEMAND,
        interval,
        output_mode="update",
    )
