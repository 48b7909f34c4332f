"""Group reports of the same incident to distinguish a burst of calls from a recurring problem.

Two requests are linked if they have the same complaint type, were created within a day of each
other, and share a lot or a street. An incident is a connected component of these links. To avoid
pairwise comparison, requests are first sessionized into bursts per location, and bursts that share
a request are then connected.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicmill.functions.text import upper_case
from civicmill.functions.times import SECONDS_PER_HOUR, epoch_period_index
from civicmill.operators.columns import alias_columns
from civicmill.operators.components import connected_components
from civicmill.operators.gathering import split_skewed_groups
from civicmill.operators.joins import Lookup
from civicmill.sources.scratch import store, materialize_result

# Grouping keys shared by all reports in a burst.
PROBLEM_KEYS = ("complaint_type", "place")


def link_reports(requests_df: DataFrame, max_gap_hours: int = 24) -> DataFrame:
    """Return each usable request's ``incident_id`` (the ID of the incident's first report) and ``incident_reports`` count."""
    return materialize_result(
        requests_df.sparkSession,
        lambda: _assign_incident_ids(requests_df, max_gap_hours * SECONDS_PER_HOUR),
        "incidents",
    )


def _assign_incident_ids(requests_df: DataFrame, max_gap_seconds: int) -> DataFrame:
    # The report struct sorts by time, then ID, so a group's minimum is its first report and provides its ID.
    columns = alias_columns(
        report=F.struct(F.unix_seconds("created_at").alias("time"), "request_id"),
        period=epoch_period_index("created_at", max_gap_seconds),
        lot=F.col("bbl"),
        street=F.concat("incident_zip", F.lit(" "), upper_case("street_name")),
    )
    reports_df = store(requests_df.select("complaint_type", *columns), "reports")

    membership_df = store(
        _assign_burst_membership(reports_df, max_gap_seconds), "burst-reports"
    )
    edges_df = membership_df.filter(F.col("burst") != F.col("other_burst"))
    components = connected_components(edges_df, "burst", "other_burst").renamed(
        node="burst"
    )
    incident_id = F.coalesce("root", "burst")["request_id"].alias("incident_id")
    linked_df = store(
        components.join(membership_df, spread_by="request_id").select(
            "request_id", incident_id
        ),
        "linked",
    )
    size_lookup = Lookup.of(linked_df.groupBy("incident_id").count(), "incident_id")
    with_sizes_df = size_lookup.join(
        linked_df, spread_by="request_id", counted_in="count"
    )
    return (
        reports_df.select("report.request_id")
        .join(with_sizes_df, "request_id", "left")
        .select(
            "request_id",
            F.coalesce("incident_id", "request_id").alias("incident_id"),
            F.coalesce("count", F.lit(1)).alias("incident_reports"),
        )
    )


def _assign_burst_membership(reports_df: DataFrame, max_gap_seconds: int) -> DataFrame:
    """Return ``burst`` and ``other_burst`` for each request in a burst; they are equal if it is in only one.

    Most locations are sessionized directly from their reports. Skewed locations are first aggregated
    to the first and last report per period. This is safe because the period length equals the maximum
    gap, so all reports in a period are linked. The window then processes one row per period,
    regardless of skew.
    """
    by_location_df = reports_df.select(
        "complaint_type",
        F.explode(F.array("lot", "street")).alias("place"),
        "period",
        "report",
    )
    non_skewed_df, skewed_df = split_skewed_groups(
        by_location_df.dropna(subset=PROBLEM_KEYS), PROBLEM_KEYS
    )
    report_span_columns = alias_columns(
        first=F.col("report"), last_time=F.col("report.time"), reports=F.lit(1)
    )
    non_skewed_bursts_df = _sessionize_spans(
        non_skewed_df.drop("period")
        .repartition(*PROBLEM_KEYS)
        .select(*PROBLEM_KEYS, *report_span_columns),
        max_gap_seconds,
    )

    period_span_aggs = alias_columns(
        first=F.min("report"), last_time=F.max("report.time"), reports=F.count("*")
    )
    period_bursts_df = _sessionize_spans(
        skewed_df.groupBy(*PROBLEM_KEYS, "period").agg(*period_span_aggs),
        max_gap_seconds,
    ).select(*PROBLEM_KEYS, "period", "burst")
    skewed_bursts_df = Lookup.of(period_bursts_df, *PROBLEM_KEYS, "period").join(
        skewed_df, "inner", spread_by="report"
    )
    membership_df = non_skewed_bursts_df.select("first.request_id", "burst").union(
        skewed_bursts_df.select("report.request_id", "burst")
    )
    return membership_df.groupBy("request_id").agg(
        *alias_columns(burst=F.min("burst"), other_burst=F.max("burst"))
    )


def _sessionize_spans(spans_df: DataFrame, max_gap_seconds: int) -> DataFrame:
    """Label each span of linked reports with the first report of its ``burst``, dropping isolated reports."""
    time_window = Window.partitionBy(*PROBLEM_KEYS).orderBy("first")
    flagged_df = spans_df.withColumns(
        {
            "follows": F.coalesce(
                F.col("first.time") - F.lag("last_time").over(time_window)
                <= max_gap_seconds,
                F.lit(False),
            ),
            "is_followed": F.lead("first.time").over(time_window) - F.col("last_time")
            <= max_gap_seconds,
        }
    )
    burst_id = F.last(F.when(~F.col("follows"), F.col("first")), ignorenulls=True).over(
        time_window
    )
    return flagged_df.withColumn("burst", burst_id).filter(
        (F.col("reports") > 1) | F.col("follows") | F.col("is_followed")
    )
