"""Request history and repeat problems per property, and service demand by property type.

Requests are pre-aggregated to a few rows per lot before any join, so high-volume lots do not cause
join skew. Most tables can be built in two ways: directly from usable, cleaned requests and usable
lots, or from *partial aggregates*, a single pre-aggregation of Silver shared by all of them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicmill.cleaning.lots import unit_band
from civicmill.functions.labels import most_frequent
from civicmill.functions.numbers import (
    WIDE_INTEGER_TYPE,
    to_hundredths,
    percentage,
    rounded_ratio,
)
from civicmill.functions.times import month_index, utc_date
from civicmill.operators.columns import alias_columns, union_all
from civicmill.operators.gathering import cluster_and_aggregate
from civicmill.settings import DEFAULT_THRESHOLDS, Thresholds
from civicmill.sources.scratch import store

# Lot attributes that describe the property type.
PROPERTY_KIND = ("land_use", "building_class")
PROPERTY_TYPE = (*PROPERTY_KIND, "residential_units")
PROFILE_LOT_ATTRIBUTES = (*PROPERTY_TYPE, "yearbuilt")

# Grouping dimensions and additive measures of the per-lot partial aggregates.
DIMENSIONS = ("complaint_type", "agency", "month", "borough")
ADDITIVE_MEASURES = ("requests", "durations", "hundredths")


def filter_to_usable_lots(df: DataFrame, lots_df: DataFrame) -> DataFrame:
    """Keep only the rows whose ``bbl`` matches a usable lot."""
    return df.join(lots_df, "bbl", "left_semi")


def compute_activity(
    requests_df: DataFrame, lots_df: DataFrame, weight: Column | int = 1
) -> DataFrame:
    """Compute the subset of ``build_profile`` columns needed by the repeat summary and peer comparison.

    Each input row counts as ``weight`` requests.
    """
    totals_df = (
        requests_df.groupBy("bbl", "borough")
        .agg(F.sum(F.lit(weight)).alias("count"))
        .groupBy("bbl")
        .agg(
            *alias_columns(
                total_requests=F.sum("count"), borough=most_frequent("borough", "count")
            )
        )
    )
    attributes_df = lots_df.select(
        "bbl", *PROPERTY_TYPE, unit_band("residential_units").alias("unit_band")
    )
    return totals_df.join(attributes_df, "bbl")


def preaggregate_requests(
    requests_df: DataFrame, carried: Sequence[str] = PROFILE_LOT_ATTRIBUTES
) -> DataFrame:
    """Aggregate requests by lot, complaint type, agency, month and borough, keeping the ``carried`` lot attributes."""
    return (
        _to_partial_aggregates(requests_df)
        .groupBy("bbl", *DIMENSIONS, *carried)
        .agg(*_merge_aggregate_exprs())
    )


def build_profile(
    requests_df: DataFrame,
    lots_df: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Build one row per lot with requests, containing its history, most frequently reported borough and attributes."""
    return _add_profile_columns(
        _aggregate_lot_history(_to_partial_aggregates(requests_df)).join(
            lots_df.select("bbl", *PROFILE_LOT_ATTRIBUTES), "bbl"
        ),
        thresholds,
    )


def build_profile_from_aggregates(
    aggregates_df: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Build the same table as ``build_profile`` from partial aggregates, without a join.

    Even high-volume lots have few aggregate rows, so the input is shuffled once, by lot.
    """
    return _add_profile_columns(
        _aggregate_lot_history(
            aggregates_df.repartition("bbl"), *PROFILE_LOT_ATTRIBUTES
        ),
        thresholds,
    )


def build_profile_from_enriched(
    requests_df: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Build the same table as ``build_profile`` in one shuffle, from materialized requests enriched with lot attributes."""
    aggregates_df = cluster_and_aggregate(
        _to_partial_aggregates(requests_df),
        ["bbl"],
        [*DIMENSIONS, *PROFILE_LOT_ATTRIBUTES],
        _merge_aggregate_exprs(),
    )
    return _add_profile_columns(
        _aggregate_lot_history(aggregates_df, *PROFILE_LOT_ATTRIBUTES), thresholds
    )


def find_repeat_problems(
    requests_df: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return one row per lot key and recurring complaint type.

    Pass only matched requests, or filter the result with ``filter_to_usable_lots``.
    """
    return _aggregate_repeat_problems(_to_partial_aggregates(requests_df), thresholds)


def find_repeat_problems_from_aggregates(
    aggregates_df: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Build the same table as ``find_repeat_problems`` from partial aggregates.

    Each lot and complaint type has few aggregate rows, so the input is shuffled once, avoiding an initial shuffle by month.
    """
    return _aggregate_repeat_problems(
        aggregates_df.repartition("bbl", "complaint_type"), thresholds
    )


def is_repeated(thresholds: Thresholds = DEFAULT_THRESHOLDS) -> Column:
    """Return whether a problem's ``request_count`` and ``active_months`` meet the repeat thresholds."""
    has_min_requests = F.col("request_count") >= thresholds.repeat_min_requests
    return has_min_requests & (F.col("active_months") >= thresholds.repeat_min_months)


def repeat_summary(problems: DataFrame, profiles: DataFrame) -> DataFrame:
    """Summarize each profiled property's repeat problems, if any: their count, top type and share of its requests."""
    summary_df = problems.groupBy("bbl").agg(
        *alias_columns(
            repeated_problem_types=F.count("*"),
            repeated_requests=F.sum("request_count"),
            longest_span_days=F.max("span_days"),
            top_repeated_type=most_frequent("complaint_type", "request_count"),
            top_repeated_count=F.max("request_count"),
        )
    )
    attributes_df = profiles.select("bbl", "total_requests", "borough", *PROPERTY_TYPE)
    return summary_df.join(attributes_df, "bbl").withColumn(
        "repeat_share", percentage("repeated_requests", "total_requests")
    )


def compute_type_variety(
    requests_df: DataFrame,
    lots_df: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Count distinct complaint types and agencies by land use and building class, overall and averaged per property."""
    counts_df = requests_df.groupBy("bbl", "complaint_type", "agency").count()
    aggregates_df = store(
        counts_df.join(lots_df.select("bbl", *PROPERTY_KIND), "bbl"), "needs"
    )
    lot_measures = alias_columns(
        total_requests=F.sum("count"),
        unique_complaint_types=F.count_distinct("complaint_type"),
        unique_agencies=F.count_distinct("agency"),
    )
    return compute_type_variety_from_aggregates(
        aggregates_df,
        aggregates_df.groupBy("bbl", *PROPERTY_KIND).agg(*lot_measures),
        thresholds,
    )


def compute_type_variety_from_aggregates(
    aggregates_df: DataFrame,
    profiles: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Build the same table as ``compute_type_variety`` from partial aggregates and profiles.

    Averages come from ``profiles``; ``aggregates_df`` supplies only the distinct values.
    """
    combinations_df = aggregates_df.select(
        *PROPERTY_KIND, "complaint_type", "agency"
    ).distinct()
    distinct_value_dfs = (
        combinations_df.select(*PROPERTY_KIND, name).distinct()
        for name in ("complaint_type", "agency")
    )
    lots_df = profiles.select(
        *PROPERTY_KIND, "total_requests", "unique_complaint_types", "unique_agencies"
    )
    property_count = F.count("total_requests")
    return (
        union_all([lots_df, *distinct_value_dfs])
        .groupBy(*PROPERTY_KIND)
        .agg(
            *alias_columns(
                properties=property_count,
                total_requests=F.sum("total_requests"),
                avg_types_per_property=rounded_ratio(
                    F.sum("unique_complaint_types"), property_count
                ),
                avg_agencies_per_property=rounded_ratio(
                    F.sum("unique_agencies"), property_count
                ),
                distinct_complaint_types=F.count("complaint_type"),
                distinct_agencies=F.count("agency"),
                enough_properties=property_count >= thresholds.min_properties,
            )
        )
    )


def compute_rates_by_building_age(
    requests_df: DataFrame, lots_df: DataFrame
) -> DataFrame:
    """Compute requests per residential unit and per 1,000 sq ft, by land use and decade built.

    Lots with no requests are included.
    """
    lot_requests = F.coalesce("count", F.lit(0))

    def compute_rate(size_column: str, per: int) -> Column:
        has_size = F.col(size_column) > 0
        total_size = F.sum(F.when(has_size, F.col(size_column).cast(WIDE_INTEGER_TYPE)))
        return F.sum(F.when(has_size, lot_requests)) * per / total_size.cast("double")

    return (
        lots_df.join(requests_df.groupBy("bbl").count(), "bbl", "left")
        .groupBy(
            "land_use",
            (F.col("yearbuilt") - F.col("yearbuilt") % 10).alias("decade_built"),
        )
        .agg(
            *alias_columns(
                lots=F.count("*"),
                lots_with_requests=F.count("count"),
                total_requests=F.sum(lot_requests),
                requests_per_res_unit=compute_rate("residential_units", per=1),
                requests_per_1000_sqft=compute_rate("bldgarea", per=1000),
            )
        )
    )


def _to_partial_aggregates(requests_df: DataFrame) -> DataFrame:
    """Convert each request to a partial aggregate with a count of one."""
    created_at = F.col("created_at")
    duration = to_hundredths("resolution_hours")
    measures = {
        "requests": F.lit(1),
        "durations": duration.isNotNull().cast("int"),
        "hundredths": duration,
    }
    return requests_df.withColumns(
        {"month": month_index(), "first": created_at, "last": created_at, **measures}
    )


def _merge_aggregate_exprs() -> list[Column]:
    sums = {name: F.sum(name) for name in ADDITIVE_MEASURES}
    return alias_columns(**sums, first=F.min("first"), last=F.max("last"))


def _aggregate_repeat_problems(
    aggregates_df: DataFrame, thresholds: Thresholds
) -> DataFrame:
    problems_df = aggregates_df.groupBy("bbl", "complaint_type").agg(
        *alias_columns(
            request_count=F.sum(
                F.when(F.isnotnull("complaint_type"), F.col("requests"))
            ),
            active_months=F.count_distinct("month"),
            first_request=F.min("first"),
            last_request=F.max("last"),
        )
    )
    span_days = F.datediff(utc_date("last_request"), utc_date("first_request"))
    return problems_df.filter(is_repeated(thresholds)).withColumn(
        "span_days", span_days
    )


def _aggregate_lot_history(aggregates_df: DataFrame, *carried: str) -> DataFrame:
    """Roll up partial aggregates into one row of request history per lot.

    The input is first aggregated to one row per lot and dimension value, so plain counts give distinct counts.
    Grouping sets would produce the same rows, but would shuffle even if the input is already partitioned by lot.
    """
    lot_columns = ["bbl", *carried]

    def mask_other_dimensions(dimension: str) -> Column:
        return F.struct(
            *(
                (F.col(name) if name == dimension else F.lit(None)).alias(name)
                for name in DIMENSIONS
            )
        )

    exploded_df = aggregates_df.select(
        *lot_columns,
        *ADDITIVE_MEASURES,
        "first",
        "last",
        F.inline(F.array(*map(mask_other_dimensions, DIMENSIONS)))
    )
    dimension_totals_df = exploded_df.groupBy(*lot_columns, *DIMENSIONS).agg(
        *_merge_aggregate_exprs()
    )

    def sum_measure(measure: str) -> Column:
        return F.sum(F.when(F.isnotnull("month"), F.col(measure)))

    measures = {
        "total_requests": sum_measure("requests"),
        "unique_complaint_types": F.count("complaint_type"),
        "unique_agencies": F.count("agency"),
        "active_months": F.count("month"),
        "first_request": F.min("first"),
        "last_request": F.max("last"),
        "avg_resolution_hours": rounded_ratio(
            sum_measure("hundredths"), sum_measure("durations") * 100
        ),
        "borough": most_frequent("borough", "requests"),
    }
    return (
        dimension_totals_df.groupBy(*lot_columns)
        .agg(*alias_columns(**measures))
        .select("bbl", *measures, *carried)
    )


def _add_profile_columns(history_df: DataFrame, thresholds: Thresholds) -> DataFrame:
    return history_df.withColumnRenamed("yearbuilt", "year_built").withColumns(
        {
            "unit_band": unit_band("residential_units"),
            "requests_per_res_unit": rounded_ratio(
                "total_requests", "residential_units"
            ),
            "building_age": thresholds.age_in_year - F.col("year_built"),
        }
    )
