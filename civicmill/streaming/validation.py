"""Streaming job that routes each version to the accepted table or the quarantine table exactly once."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from civicmill.functions.times import TimestampLike
from civicmill.jobs.layout import ACCEPTED_VERSIONS, REJECTED_VERSIONS, OutputFolder
from civicmill.operators.duplicates import deduplicate_stream
from civicmill.plans.screening import get_usable_lots
from civicmill.plans.silver import enrich_requests, lot_lookup
from civicmill.plans.versions import screen_versions
from civicmill.sources.scratch import store
from civicmill.streaming.feed import start_job


def start(
    feed: DataFrame,
    lots: DataFrame,
    output: OutputFolder,
    as_of: TimestampLike,
    interval: str | None = None,
) -> StreamingQuery:
    """Clean, validate and enrich versions as they arrive.

    The state retains every ``update_id``, so duplicates are dropped no matter how late they arrive. Each
    micro-batch writes its own directory in both tables, and a replay overwrites that directory.
    """
    lookup = lot_lookup(get_usable_lots(lots))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        accepted, rejected = screen_versions(store(batch_df, "versions"), as_of)
        output.overwrite(
            {
                ACCEPTED_VERSIONS: enrich_requests(accepted, lookup),
                REJECTED_VERSIONS: rejected,
            },
            batch_id,
        )

    return start_job(
        deduplicate_stream(feed, ["update_id"]),
        write_batch,
        output,
        "validation",
        interval,
    )
