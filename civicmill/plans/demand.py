"""Request volume by area and time period. Each function expects usable, cleaned requests."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicmill.functions.labels import first_matching_label
from civicmill.functions.numbers import percentage, rounded_ratio
from civicmill.functions.times import month_index, utc_date
from civicmill.operators.columns import alias_columns
from civicmill.operators.ranking import desc_nulls_last_order

# 2^14 registers give a HyperLogLog sketch a standard error of 0.8%, in 8 kB.
SKETCH_PRECISION = 14


def aggregate_by_area_month(requests: DataFrame) -> DataFrame:
    """Count requests, distinct complaint types and distinct lot keys per borough, community board and month."""
    return requests.groupBy(
        "borough", "community_board", "request_year", "request_month"
    ).agg(
        *alias_columns(
            total_requests=F.count("*"),
            unique_complaint_types=F.count_distinct("complaint_type"),
            unique_properties=F.count_distinct("bbl"),
        )
    )


def aggregate_by_complaint_borough(requests: DataFrame) -> DataFrame:
    """Compute the request count, rank and share of each complaint type within each borough."""
    counts = requests.groupBy("borough", "complaint_type").agg(
        F.count("complaint_type").alias("total_requests")
    )
    window = Window.partitionBy("borough")
    return counts.filter(F.col("total_requests") > 0).withColumns(
        {
            "rank_in_borough": F.row_number().over(
                window.orderBy(
                    *desc_nulls_last_order("total_requests", "complaint_type")
                )
            ),
            "share_of_borough_pct": percentage(
                "total_requests", F.sum("total_requests").over(window)
            ),
        }
    )


def compute_trend_by_zip(requests: DataFrame) -> DataFrame:
    """Compute monthly request counts per ZIP code, with year-over-year change and a trailing 12-month total.

    Window frames are range-based rather than row-based, so months without requests are not skipped.
    """
    monthly_counts = (
        requests.filter(F.isnotnull("incident_zip"))
        .groupBy("incident_zip", "request_year", "request_month")
        .agg(F.count("*").alias("total_requests"))
    )
    window = Window.partitionBy("incident_zip").orderBy("_month")
    total = F.sum("total_requests")
    return (
        monthly_counts.withColumn("_month", month_index())
        .withColumn(
            "year_ago_requests",
            F.coalesce(total.over(window.rangeBetween(-12, -12)), F.lit(0)),
        )
        .withColumn(
            "change_pct",
            percentage(
                F.col("total_requests") - F.col("year_ago_requests"),
                "year_ago_requests",
            ),
        )
        .withColumn("trailing_year_requests", total.over(window.rangeBetween(-11, 0)))
        .drop("_month")
    )


def detect_surges(
    requests: DataFrame,
    baseline_days: int = 28,
    min_requests: int = 10,
    min_ratio: int = 3,
) -> DataFrame:
    """Find days when a borough's volume for a complaint type spikes above its baseline, e.g. after a storm.

    The baseline is the mean over the preceding ``baseline_days``, including days with no requests.
    A complaint type with less history than that in the borough has no baseline and is not flagged.
    """
    daily_counts = requests.groupBy(
        "borough", "complaint_type", utc_date("created_at").alias("request_date")
    ).count()
    epoch_day = F.unix_date("request_date")
    request_count = F.col("count")
    window = Window.partitionBy("borough", "complaint_type").orderBy(epoch_day)
    with_baseline = daily_counts.withColumns(
        {
            "_earlier": F.coalesce(
                F.sum(request_count).over(window.rangeBetween(-baseline_days, -1)),
                F.lit(0),
            ),
            "_has_baseline": epoch_day - F.min(epoch_day).over(window) >= baseline_days,
        }
    )
    is_surge = (request_count >= min_requests) & (
        request_count * baseline_days >= F.col("_earlier") * min_ratio
    )
    return with_baseline.filter(F.col("_has_baseline") & is_surge).select(
        "borough",
        "complaint_type",
        "request_date",
        *alias_columns(
            requests=request_count,
            usual_requests=rounded_ratio("_earlier", F.lit(baseline_days)),
        ),
    )


def estimate_affected_properties(requests: DataFrame) -> DataFrame:
    """Count requests and approximate distinct lot keys at board, borough and city level, per year and overall.

    Distinct counts are not additive, but HyperLogLog sketches can be merged. Sketches are built once
    per community board and year, then rolled up.
    """
    keys = ["borough", "community_board", "request_year"]
    sketches = requests.groupBy(*keys).agg(
        *alias_columns(
            requests=F.count("*"), sketch=F.hll_sketch_agg("bbl", SKETCH_PRECISION)
        )
    )
    areas = (["borough", "community_board"], ["borough"], [])
    grouping_sets = [
        area + period for area in areas for period in (["request_year"], [])
    ]
    is_grouped_by = {
        "board": F.grouping("community_board") == 0,
        "borough": F.grouping("borough") == 0,
    }
    measures = alias_columns(
        area_level=first_matching_label(is_grouped_by, otherwise="city"),
        total_requests=F.sum("requests"),
        approx_properties=F.hll_sketch_estimate(F.hll_union_agg("sketch")),
    )
    rolled_up = sketches.groupingSets(grouping_sets, *keys).agg(*measures)
    return rolled_up.select("area_level", *keys, "total_requests", "approx_properties")
