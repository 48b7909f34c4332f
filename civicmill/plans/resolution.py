"""Resolution time and reliability metrics. Each function takes usable, cleaned requests."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicmill.cleaning.lifecycle import is_unresolved
from civicmill.functions.numbers import (
    WIDE_INTEGER_TYPE,
    to_hundredths,
    percentage,
    rounded_ratio,
)
from civicmill.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    to_timestamp_column,
    epoch_period_index,
    utc_date,
)
from civicmill.operators.columns import alias_columns
from civicmill.operators.gathering import cluster_and_aggregate
from civicmill.operators.quantiles import build_histogram, quantile
from civicmill.settings import DEFAULT_THRESHOLDS, Thresholds


def compute_duration_statistics(
    requests: DataFrame,
    group_keys: Sequence[str],
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Compute the mean, median, p90 and dispersion of resolution time, and the unresolved percentage, per group.

    All statistics come from a histogram with 0.01-hour bins, which limits a group to fewer than a
    million rows per year of its longest duration. ``cv_hours`` (the coefficient of variation) uses
    the published, rounded standard deviation and mean.
    """
    histogram = build_histogram(
        requests.withColumn("duration", to_hundredths("resolution_hours")),
        group_keys,
        "duration",
        *alias_columns(
            requests=F.count("*"),
            unresolved=F.count_if(is_unresolved(thresholds.final_statuses)),
        ),
    )
    weighted_duration = (F.col("duration") * F.col("frequency")).cast(WIDE_INTEGER_TYPE)
    aggregates = histogram.groupBy(*group_keys).agg(
        *alias_columns(
            total_requests=F.sum("requests"),
            closed_with_valid_time=F.sum("frequency"),
            num_unresolved=F.sum("unresolved"),
            median_hours=quantile("duration", 50) / 100,
            p90_hours=quantile("duration", 90) / 100,
            total=F.sum(weighted_duration),
            squares=F.sum(weighted_duration * F.col("duration")),
        )
    )
    duration_count = F.col("closed_with_valid_time")
    statistics = aggregates.withColumns(
        {
            "avg_hours": rounded_ratio("total", duration_count * 100),
            "stddev_hours": F.round(
                _sample_stddev(duration_count, F.col("total"), F.col("squares"))
            )
            / 100,
            "pct_unresolved": percentage("num_unresolved", "total_requests"),
        }
    ).drop("total", "squares")
    return statistics.withColumns(
        {
            "cv_hours": rounded_ratio(
                to_hundredths("stddev_hours"), to_hundredths("avg_hours")
            ),
            "enough_data": duration_count >= thresholds.min_durations,
        }
    )


def aggregate_by_agency_complaint(
    requests: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Compute duration statistics per agency and complaint type."""
    return compute_duration_statistics(
        requests, ["agency", "complaint_type"], thresholds
    )


def aggregate_by_borough_month(
    requests: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Compute duration statistics per borough and creation month."""
    return compute_duration_statistics(
        requests, ["borough", "request_year", "request_month"], thresholds
    )


def due_date_compliance(requests: DataFrame, as_of: datetime) -> DataFrame:
    """Compute the on-time closure rate and overdue count per agency and complaint type.

    Only requests with a due date at or after their creation time are included.
    """
    due_at = F.col("due_at")
    closed_at = _valid_closed_at()
    has_valid_due_date = due_at >= F.col("created_at")
    counts = requests.groupBy("agency", "complaint_type").agg(
        *alias_columns(
            with_due_date=F.count_if(has_valid_due_date),
            closed_on_time=F.count_if(has_valid_due_date & (closed_at <= due_at)),
            closed_late=F.count_if(has_valid_due_date & (closed_at > due_at)),
            open_overdue=F.count_if(
                has_valid_due_date
                & is_unresolved()
                & (due_at < to_timestamp_column(as_of))
            ),
        )
    )
    on_time_pct = percentage(
        "closed_on_time", F.col("closed_on_time") + F.col("closed_late")
    )
    return counts.filter(F.col("with_due_date") > 0).withColumn(
        "on_time_pct", on_time_pct
    )


def compute_on_time_resolution_rates(
    requests: DataFrame, as_of: datetime, target_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Compute the percentage of requests resolved within each target, per agency and complaint type.

    Duration statistics cover only closed requests, so they favor agencies that leave hard requests
    open. Here unresolved requests count as misses, and requests younger than the target are excluded.
    """
    created_seconds = F.unix_seconds("created_at")
    closed_seconds = F.unix_seconds(_valid_closed_at())

    def count_for_target(days: int) -> Column:
        deadline = created_seconds + days * SECONDS_PER_DAY
        is_due = (closed_seconds.isNotNull() | is_unresolved()) & (
            deadline <= F.unix_seconds(to_timestamp_column(as_of))
        )
        counts = alias_columns(
            requests_due=F.count_if(is_due),
            resolved_in_time=F.count_if(is_due & (closed_seconds <= deadline)),
        )
        return F.struct(F.lit(days).alias("target_days"), *counts)

    return (
        requests.groupBy("agency", "complaint_type")
        .agg(F.array(*map(count_for_target, target_days)).alias("_outcomes"))
        .select("agency", "complaint_type", F.inline("_outcomes"))
        .filter(F.col("requests_due") > 0)
        .withColumn("in_time_pct", percentage("resolved_in_time", "requests_due"))
    )


def compute_backlog(requests: DataFrame, as_of: datetime) -> DataFrame:
    """Count the requests opened, resolved and still open per agency and month, up to ``as_of``.

    Requests that are neither resolved nor unresolved have no reliable closing time and are excluded.
    """

    def truncate_to_month(timestamp: Column | str) -> Column:
        return F.trunc(utc_date(timestamp), "month")

    def build_event(month_start: Column, opened: int, resolved: int) -> Column:
        return F.struct(
            *alias_columns(
                month_start=month_start, opened=F.lit(opened), resolved=F.lit(resolved)
            )
        )

    closed_at = _valid_closed_at()
    opened_month = F.when(
        closed_at.isNotNull() | is_unresolved(), truncate_to_month("created_at")
    )
    active_months = (
        requests.select(
            "agency",
            F.inline(
                F.array(
                    build_event(opened_month, 1, 0),
                    build_event(truncate_to_month(closed_at), 0, 1),
                )
            ),
        )
        .filter(F.isnotnull("month_start"))
        .groupBy("agency", F.col("month_start").alias("_active"))
        .agg(*alias_columns(opened=F.sum("opened"), resolved=F.sum("resolved")))
    )
    # Forward-fill each active month's backlog through the following months with no activity.
    agency_window = Window.partitionBy("agency").orderBy("_active")
    month_ranges = active_months.withColumns(
        {
            "backlog": F.sum(F.col("opened") - F.col("resolved")).over(agency_window),
            "_through": F.coalesce(
                F.add_months(F.lead("_active").over(agency_window), -1),
                truncate_to_month(to_timestamp_column(as_of)),
            ),
        }
    )
    all_months = month_ranges.withColumn(
        "month_start",
        F.explode(F.sequence("_active", "_through", F.expr("INTERVAL 1 MONTH"))),
    )
    is_active = F.col("month_start") == F.col("_active")
    event_counts = (
        F.when(is_active, F.col(name)).otherwise(0).alias(name)
        for name in ("opened", "resolved")
    )
    return all_months.select("agency", "month_start", *event_counts, "backlog")


def compute_recurrence_after_closing(
    requests: DataFrame, lots: DataFrame, within_hours: int = 720
) -> DataFrame:
    """Count closures followed by a new report at the same lot, per agency and complaint type.

    To avoid a self-join, time is bucketed into periods of ``within_hours``. A closure has a recurrence
    if and only if the last report in its period comes after it, or the first report in the next period
    is within the horizon. Events are pre-aggregated per second, so the period length bounds the size
    of each window partition, even for heavily skewed lots.
    """
    horizon_seconds = within_hours * SECONDS_PER_HOUR
    created_at = F.col("created_at")
    closed_at = _valid_closed_at()

    def build_event(period: Column, **values: Column) -> Column:
        fields = ("agency", "closed", "report", "next_period_report")
        return F.struct(
            period.alias("period"),
            *(values.get(name, F.lit(None)).alias(name) for name in fields),
        )

    events = F.array(
        build_event(
            epoch_period_index(closed_at, horizon_seconds),
            agency=F.col("agency"),
            closed=F.unix_seconds(closed_at),
        ),
        build_event(
            epoch_period_index(created_at, horizon_seconds),
            report=F.unix_seconds(created_at),
        ),
        build_event(
            epoch_period_index(created_at, horizon_seconds) - 1,
            next_period_report=F.unix_seconds(created_at),
        ),
    )
    partition_keys = ["bbl", "complaint_type", "period"]
    exploded_events = requests.select(
        "bbl", "complaint_type", F.inline(events), F.lit(1).alias("events")
    )
    event_counts = cluster_and_aggregate(
        exploded_events.dropna(subset=partition_keys),
        partition_keys,
        ["agency", "closed"],
        alias_columns(
            events=F.sum("events"),
            report=F.max("report"),
            next_period_report=F.min("next_period_report"),
        ),
    )
    period_window = Window.partitionBy(*partition_keys)
    last_report = F.max("report").over(period_window)
    next_report = F.min("next_period_report").over(period_window)
    has_recurrence = (last_report > F.col("closed")) | (
        next_report <= F.col("closed") + horizon_seconds
    )
    counts_per_lot = (
        event_counts.withColumn(
            "recurring", F.when(has_recurrence, F.col("events")).otherwise(0)
        )
        .filter(F.isnotnull("closed"))
        .groupBy("bbl", "agency", "complaint_type")
        .agg(*alias_columns(closures=F.sum("events"), recurred=F.sum("recurring")))
    )
    return (
        counts_per_lot.join(lots, "bbl", "left_semi")
        .groupBy("agency", "complaint_type")
        .agg(*alias_columns(closures=F.sum("closures"), recurred=F.sum("recurred")))
        .withColumn("recurrence_pct", percentage("recurred", "closures"))
    )


def _valid_closed_at() -> Column:
    """Return ``closed_at`` for requests with a valid duration, otherwise null."""
    return F.when(F.isnotnull("resolution_hours"), F.col("closed_at"))


def _sample_stddev(count: Column, total: Column, sum_of_squares: Column) -> Column:
    """Return the sample standard deviation, or null for fewer than two values.

    The subtraction uses integers to avoid catastrophic cancellation.
    """
    count = count.cast(WIDE_INTEGER_TYPE)
    total = total.cast(WIDE_INTEGER_TYPE)
    variance_numerator = (count * sum_of_squares - total * total).cast("double")
    return F.sqrt(
        F.try_divide(variance_numerator, (count * (count - 1)).cast("double"))
    )
