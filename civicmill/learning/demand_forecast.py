"""Forecast a year of monthly demand for every borough and complaint type.

Most series are sparse, so they are forecast top-down from larger aggregates:

    forecast = expected citywide total * the series' recent citywide share * the month's seasonal share

Each complaint type's seasonal shares are shrunk towards the citywide shares unless they are consistent
across years. This keeps one-off events, such as storms, out of the forecast.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicmill.operators.columns import alias_columns
from civicmill.sources.scratch import store

# Exponential decay per year, used to weight history when computing a series' citywide share.
YEARLY_DECAY = 0.6

# The lookback in years for citywide growth, and the damping applied when extrapolating it.
GROWTH_YEARS = 3
GROWTH_DAMPING = 0.5


def forecast_year(requests: DataFrame, year: int) -> DataFrame:
    """Return ``forecast_requests`` and ``actual_requests`` for each series and ``month_start`` in ``year``.

    A series is a borough and complaint type pair observed before ``year``. Forecasts use no data from
    ``year`` or later. The requests are aggregated once, to monthly counts.
    """
    series = F.struct("borough", "complaint_type").alias("series")
    eligible = requests.filter(
        F.isnotnull("complaint_type") & (F.col("request_year") <= year)
    )
    counts = store(
        eligible.groupBy(
            series, "complaint_type", "request_year", "request_month"
        ).count(),
        "months",
    )
    history = counts.filter(F.col("request_year") < year)
    month_start = F.make_date(F.lit(year), "request_month", F.lit(1))

    actuals = counts.filter(F.col("request_year") == year).select(
        "series", "request_month", "count"
    )
    components = _forecast_yearly_totals(history, year).join(
        _estimate_monthly_shares(history), "complaint_type"
    )
    return components.join(actuals, ["series", "request_month"], "left").select(
        "series.*",
        *alias_columns(
            month_start=month_start,
            actual_requests=F.coalesce("count", F.lit(0)),
            forecast_requests=F.col("level") * F.col("share"),
        ),
    )


def _forecast_yearly_totals(history: DataFrame, year: int) -> DataFrame:
    """Forecast each series' total requests for ``year``. Only citywide yearly totals are collected to the driver."""
    city_totals = dict(history.groupBy("request_year").agg(F.sum("count")).collect())
    last_total = city_totals.get(year - 1, 0)
    base_total = city_totals.get(year - 1 - GROWTH_YEARS)
    growth = (
        min(last_total / base_total, 2) ** (GROWTH_DAMPING / GROWTH_YEARS)
        if base_total
        else 1
    )
    weighted_city_total = sum(
        total * YEARLY_DECAY ** (year - past_year)
        for past_year, total in city_totals.items()
    )
    weighted_count = F.sum(
        F.col("count") * F.pow(F.lit(YEARLY_DECAY), year - F.col("request_year"))
    )
    return history.groupBy("series", "complaint_type").agg(
        (weighted_count * (last_total * growth / (weighted_city_total or 1))).alias(
            "level"
        )
    )


def _estimate_monthly_shares(history: DataFrame) -> DataFrame:
    """Estimate each calendar month's ``share`` of yearly requests for every complaint type."""
    counts_by_month = F.array(
        *(
            F.expr(f"sum(if(request_month = {month}, count, 0))")
            for month in range(1, 13)
        )
    )

    def build_month_grid(*keys: str) -> DataFrame:
        yearly_counts = history.groupBy(*keys, "request_year").agg(
            *alias_columns(counts=counts_by_month, total=F.sum("count"))
        )
        monthly_counts = yearly_counts.select(
            *keys, "total", F.posexplode("counts").alias("place", "count")
        )
        return monthly_counts.withColumn("request_month", F.col("place") + 1)

    city_shares = _shrink_seasonal_shares(
        build_month_grid().withColumn("share", F.lit(1 / 12)), []
    )
    return _shrink_seasonal_shares(
        build_month_grid("complaint_type").join(
            F.broadcast(city_shares), "request_month"
        ),
        ["complaint_type"],
    )


def _shrink_seasonal_shares(
    monthly_counts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Blend each month's prior ``share`` with the observed share, weighted by its consistency across years.

    The squared sum of the yearly residuals minus their sum of squares measures agreement between
    years. A weight is computed for the month and for all months pooled, and the lower one is used.
    """
    residual = F.col("count") - F.col("total") * F.col("share")
    residual_stats = monthly_counts.groupBy(*keys, "request_month", "share").agg(
        *alias_columns(
            surplus=F.sum(residual),
            own=F.sum(residual * residual),
            total=F.sum("total"),
            years=F.count("*"),
        )
    )
    group_window = Window.partitionBy(*keys)
    squared_sum = F.col("surplus") * F.col("surplus")
    num_years = F.col("years")
    pooled_noise_ratio = F.try_divide(
        F.sum("own").over(group_window), F.sum(squared_sum).over(group_window)
    )
    noise_ratio = F.greatest(F.try_divide("own", squared_sum), pooled_noise_ratio)
    weight = F.greatest(
        F.try_divide((1 - noise_ratio) * num_years, num_years - 1), F.lit(0.0)
    )
    adjusted = residual_stats.withColumn(
        "share",
        F.greatest(F.col("share") + weight * F.expr("surplus / total"), F.lit(0.0)),
    )
    return adjusted.select(
        *keys,
        "request_month",
        (F.col("share") / F.sum("share").over(group_window)).alias("share"),
    )
