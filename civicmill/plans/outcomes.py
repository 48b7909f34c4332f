"""Resolution outcomes of closed requests, and delays by community board relative to citywide baselines."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicmill.functions.labels import first_matching_label
from civicmill.functions.numbers import to_hundredths, percentage, rounded_ratio
from civicmill.functions.text import normalize_whitespace
from civicmill.operators.columns import alias_columns
from civicmill.operators.joins import Lookup, estimate_total_bytes
from civicmill.settings import DEFAULT_THRESHOLDS, Thresholds
from civicmill.sources.scratch import (
    store,
    materialize_with_metrics,
    materialize_result,
)

# The z-score for a two-sided 95% confidence interval.
Z_95 = 1.96


def summarize_resolution_outcomes(
    requests_df: DataFrame, min_requests: int = 30
) -> DataFrame:
    """Compute the closed request count, share of the agency total and mean duration per agency and ``outcome``.

    A resolution description is standard if at least ``min_requests`` closed requests share it after
    whitespace normalization. A request's outcome is the longest standard description that is a prefix
    of its own and ends on a word boundary. To avoid pairwise comparison, each distinct description is
    truncated to the lengths of the standard descriptions, and these prefixes are used as join keys.
    """

    def classify_outcomes() -> DataFrame:
        text = F.col("text")
        duration = to_hundredths("resolution_hours")
        measures = {
            "requests": F.count("*"),
            "hundredths": F.sum(duration),
            "durations": F.count(duration),
        }
        closed_df = requests_df.filter("is_closed_status").withColumn(
            "text", normalize_whitespace("resolution_description")
        )
        descriptions_df = store(
            closed_df.groupBy("agency", "text").agg(*alias_columns(**measures)),
            "descriptions",
        )

        totals_df = descriptions_df.groupBy(text.alias("beginning")).agg(
            F.sum("requests").alias("uses")
        )
        standard_df = totals_df.filter(
            F.isnotnull("beginning") & (F.col("uses") >= min_requests)
        )
        prefix_lengths = F.collect_set(F.length("beginning"))
        standard_df, metrics = materialize_with_metrics(
            standard_df,
            "standard",
            lengths=prefix_lengths,
            size=estimate_total_bytes(standard_df),
        )
        hashed_df = descriptions_df.withColumn("digest", F.sha2(text, 256))
        prefixes_df = hashed_df.withColumn(
            "beginning", _explode_prefixes(text, metrics["lengths"])
        ).drop("text")
        joined_df = Lookup(standard_df, ("beginning",), metrics["size"]).join(
            prefixes_df, spread_by="digest"
        )

        longest_match = F.max(F.when(F.isnotnull("uses"), F.col("beginning")))
        outcome = F.coalesce(
            longest_match,
            first_matching_label(
                {"(missing)": F.isnull("digest")}, otherwise="(other)"
            ),
        )
        classified_df = joined_df.groupBy("agency", "digest", *measures).agg(
            outcome.alias("outcome")
        )
        return classified_df.groupBy("agency", "outcome").agg(
            *(F.sum(name).alias(name) for name in measures)
        )

    return materialize_result(
        requests_df.sparkSession, classify_outcomes, "outcomes"
    ).select(
        "agency",
        "outcome",
        "requests",
        percentage(
            "requests", F.sum("requests").over(Window.partitionBy("agency"))
        ).alias("share_pct"),
        rounded_ratio("hundredths", F.col("durations") * 100).alias("avg_hours"),
    )


def compute_delay_by_board(
    requests_df: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Compute each community board's resolution time as a multiple of the citywide baseline.

    Baselines are per agency, complaint type and year. ``delay_factor`` is a geometric mean, reported with
    its 95% confidence interval and ``spread_factor``. Requests are aggregated once into sufficient
    statistics: the count, mean and variance of the log durations per board and baseline group.
    """
    baseline_keys = ("agency", "complaint_type", "request_year")
    log_hours = F.log1p("resolution_hours")
    stats_df = (
        requests_df.filter(F.isnotnull("resolution_hours"))
        .groupBy("community_board", *baseline_keys)
        .agg(
            *alias_columns(
                count=F.count("*"), mean=F.avg(log_hours), variance=F.var_pop(log_hours)
            )
        )
    )
    count = F.col("count")
    excess = F.col("excess")
    baseline_window = Window.partitionBy(*baseline_keys)
    baseline_mean = F.sum(count * F.col("mean")).over(baseline_window) / F.sum(
        count
    ).over(baseline_window)

    total_count = F.sum(count)
    mean_excess = F.sum(count * excess) / F.sum(count)
    sum_of_squares = (
        F.sum(count * (F.col("variance") + excess * excess))
        - total_count * mean_excess * mean_excess
    )
    stddev = F.sqrt(
        F.try_divide(F.greatest(sum_of_squares, F.lit(0.0)), total_count - 1)
    )
    margin_of_error = Z_95 * stddev / F.sqrt(total_count)
    measures = alias_columns(
        resolved_requests=total_count,
        delay_factor=F.exp(mean_excess),
        factor_low=F.exp(mean_excess - margin_of_error),
        factor_high=F.exp(mean_excess + margin_of_error),
        spread_factor=F.exp(stddev),
        enough_data=total_count >= thresholds.min_durations,
    )
    return (
        stats_df.withColumn("excess", F.col("mean") - baseline_mean)
        .groupBy("community_board")
        .agg(*measures)
    )


def _explode_prefixes(text: Column, lengths: list[int]) -> Column:
    """Explode the text into prefixes of the given lengths that end on a word boundary, or one null row if none do."""
    padded = F.concat(text, F.lit(" "))
    word_boundaries = F.filter(
        F.lit(lengths).cast("array<int>"),
        lambda length: F.substring(padded, length + 1, 1) == " ",
    )
    return F.explode_outer(
        F.transform(word_boundaries, lambda length: F.left(text, length))
    )
