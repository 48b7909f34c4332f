"""Streaming job that raises an alert when incoming requests make a problem meet the repeat thresholds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from civicmill.functions.times import TimestampLike, month_index
from civicmill.jobs.layout import REPEAT_ALERTS, OutputFolder
from civicmill.operators.columns import alias_columns
from civicmill.operators.duplicates import deduplicate_stream
from civicmill.operators.joins import Lookup
from civicmill.plans.properties import is_repeated
from civicmill.plans.screening import get_usable_lots
from civicmill.plans.versions import screen_versions
from civicmill.session import run_concurrently
from civicmill.settings import DEFAULT_THRESHOLDS, Thresholds
from civicmill.sources.change_log import ChangeLog
from civicmill.sources.scratch import scratch_scope, store
from civicmill.streaming.feed import start_job

# Internal tables: problems that already repeated before the feed, and historical requests for all other problems.
KNOWN_PROBLEMS_TABLE = "repeat_known_problems"
HISTORY_TABLE = "repeat_history"

PROBLEM_KEYS = ("bbl", "complaint_type")


def table(output: OutputFolder) -> ChangeLog:
    """Return the alerts table, which has one row per problem with its counts."""
    return output.change_log(REPEAT_ALERTS, PROBLEM_KEYS)


def start(
    feed: DataFrame,
    history: DataFrame,
    lots: DataFrame,
    output: OutputFolder,
    as_of: TimestampLike,
    interval: str | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> StreamingQuery:
    """Write an alert in the micro-batch in which a problem first qualifies, and keep its counts up to date.

    The state holds each problem's distinct requests and months and their counts, so duplicates and
    replays are not double-counted. ``history`` holds the cleaned requests that predate the feed. It is
    saved on the first start and loaded into the state by the first micro-batch; later batches do not read it.
    """
    known_problems, usable_lots = run_concurrently(
        output.spark,
        lambda: _save_history(history, output, thresholds),
        lambda: Lookup.of(get_usable_lots(lots).select("bbl"), "bbl"),
    )
    incoming = _select_occurrences(screen_versions(feed, as_of).accepted)
    historical = feed.sparkSession.readStream.schema(incoming.schema).parquet(
        output.table(HISTORY_TABLE).path
    )
    unpivoted = incoming.union(historical).unpivot(
        list(PROBLEM_KEYS), ["request_id", "month"], "kind", "value"
    )
    is_month = F.col("kind") == "month"
    count_exprs = alias_columns(
        request_count=F.count_if(~is_month), active_months=F.count_if(is_month)
    )
    problem_counts = (
        deduplicate_stream(unpivoted, unpivoted.columns)
        .groupBy(*PROBLEM_KEYS)
        .agg(*count_exprs)
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        problems_at_usable_lots = usable_lots.join(
            store(batch_df, "repeated"), "left_semi", spread_by=None
        )
        table(output).upsert(
            known_problems.join(problems_at_usable_lots, "left_anti", spread_by=None),
            batch_id,
        )

    repeated_problems = problem_counts.filter(is_repeated(thresholds))
    return start_job(
        repeated_problems,
        write_batch,
        output,
        REPEAT_ALERTS,
        interval,
        output_mode="update",
    )


def _save_history(
    history: DataFrame, output: OutputFolder, thresholds: Thresholds
) -> Lookup:
    """Return a lookup of problems that already repeat, and save the remaining history to seed the stream.

    Known problems raise no alert, so their requests, including those of the highest-volume lots, are dropped.
    """
    known_problems_table = output.table(KNOWN_PROBLEMS_TABLE)
    history_table = output.table(HISTORY_TABLE)
    if not history_table.is_complete():
        with scratch_scope(output.spark):
            occurrences = store(_select_occurrences(history), "history")
            count_exprs = alias_columns(
                request_count=F.count_distinct("request_id"),
                active_months=F.count_distinct("month"),
            )
            repeated_problems = (
                occurrences.groupBy(*PROBLEM_KEYS)
                .agg(*count_exprs)
                .filter(is_repeated(thresholds))
            )
            known_problems = Lookup.of(
                repeated_problems.select(*PROBLEM_KEYS), *PROBLEM_KEYS
            )
            known_problems_table.overwrite(known_problems.table)
            history_table.overwrite(
                known_problems.join(occurrences, "left_anti", spread_by="request_id")
            )
    return Lookup.of(known_problems_table.read(), *PROBLEM_KEYS)


def _select_occurrences(requests: DataFrame) -> DataFrame:
    month = month_index().cast("string").alias("month")
    return requests.select(*PROBLEM_KEYS, "request_id", month).dropna(
        subset=PROBLEM_KEYS
    )
