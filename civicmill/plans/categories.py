"""Map category variants to canonical values so that counts aren't split across them.

Cleaning never merges categories. This module infers merges from the data and proposes them as a
mapping table that can be reviewed and edited before it is applied.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicmill.functions.labels import most_frequent, first_matching_label
from civicmill.functions.times import month_index
from civicmill.operators.columns import alias_columns, union_with_label
from civicmill.operators.joins import Lookup
from civicmill.operators.ranking import desc_nulls_last_order
from civicmill.plans.properties import filter_to_usable_lots, find_repeat_problems
from civicmill.sources.scratch import store, materialize_result

# Accented Latin letters and their ASCII equivalents.
ACCENTED_CHARS = "àáâãäåçèéêëìíîïñòóôõöùúûüýÿ"
UNACCENTED_CHARS = "aaaaaaceeeeiiiinooooouuuuyy"

# English plural suffix patterns and their replacements, applied in order.
PLURAL_ENDINGS = (
    (r"(?<=\p{L}{2})ies\b", "y"),
    (r"(?<=ss|x|ch|sh)es\b", ""),
    (r"(?<=\p{L}{2}[^s ])s\b", ""),
)

# Minimum share and number of an agency code's requests that must name an office for the code to map to it.
OFFICE_MIN_SHARE = 0.8
OFFICE_MIN_REQUESTS = 10

# Share of a code's requests trimmed from each end as outliers when computing its active period.
NOISE_SHARE = 0.05


def propose_merges(requests: DataFrame) -> DataFrame:
    """Propose a canonical value for every complaint type and agency code in the usable requests.

    Columns: ``column_name``, ``value``, ``canonical_value``, ``reason`` (null if unchanged),
    ``requests`` (count for the value) and ``merged_requests`` (total for its canonical value).

    Complaint types that differ only in case, accents, punctuation, spacing or plurals map to the
    most frequent spelling. An agency code maps to the newest code for the same office if it was
    retired before that code was introduced. Types that only share words, and codes with
    overlapping active periods, are not merged.
    """
    agency_cols = ["agency", "agency_name", "_month"]
    counts = (
        requests.withColumn("_month", month_index())
        .groupingSets([["complaint_type"], agency_cols], "complaint_type", *agency_cols)
        .agg(F.count("*").alias("requests"))
    )
    counts = store(counts, "categories")
    proposals = {
        column: propose(
            counts.withColumnRenamed(column, "value").filter(F.isnotnull("value"))
        )
        for column, propose in {
            "complaint_type": _map_spelling_variants,
            "agency": _map_renamed_agencies,
        }.items()
    }
    is_merged = F.col("value") != F.col("canonical_value")
    reasons = {
        "renamed": is_merged & (F.col("column_name") == "agency"),
        "spelling": is_merged,
    }
    return union_with_label("column_name", proposals).select(
        "column_name",
        "value",
        "canonical_value",
        first_matching_label(reasons).alias("reason"),
        "requests",
        F.sum("requests")
        .over(Window.partitionBy("column_name", "canonical_value"))
        .alias("merged_requests"),
    )


def apply_merges(requests: DataFrame, merges: DataFrame) -> DataFrame:
    """Replace complaint types and agencies with their canonical values, for use in any of the analyses."""
    changes = merges.filter(F.col("value") != F.col("canonical_value"))
    for column in ("complaint_type", "agency"):
        mapping = changes.filter(F.col("column_name") == column).select(
            F.col("value").alias(column), "canonical_value"
        )
        requests = (
            Lookup.of(mapping, column)
            .join(requests, spread_by="created_at")
            .withColumn(column, F.coalesce("canonical_value", column))
            .select(*requests.columns)
        )
    return requests


def merged_repeat_problems(requests: DataFrame, lots: DataFrame) -> DataFrame:
    """Find repeat problems on usable lots after applying all proposed merges."""
    columns = [
        "bbl",
        "complaint_type",
        "agency",
        "agency_name",
        "created_at",
        "request_year",
        "request_month",
    ]

    def merge_and_count() -> DataFrame:
        df = store(requests.select(*columns, "resolution_hours"), "requests")
        return filter_to_usable_lots(
            find_repeat_problems(apply_merges(df, propose_merges(df))), lots
        )

    return materialize_result(requests.sparkSession, merge_and_count, "merged-problems")


def normalize_spelling(column: str) -> Column:
    """Lowercase the text and strip accents, punctuation and plural suffixes. Empty results become null."""
    normalized = F.trim(
        F.regexp_replace(
            F.translate(F.lower(column), ACCENTED_CHARS, UNACCENTED_CHARS),
            r"[^\p{L}\p{M}\p{N}]+",
            " ",
        )
    )
    for pattern, replacement in PLURAL_ENDINGS:
        normalized = F.regexp_replace(normalized, pattern, replacement)
    return F.nullif(normalized, F.lit(""))


def _map_spelling_variants(types: DataFrame) -> DataFrame:
    variant_window = Window.partitionBy("_key").orderBy(
        *desc_nulls_last_order("requests", "value")
    )
    keyed = types.withColumn("_key", F.coalesce(normalize_spelling("value"), "value"))
    return keyed.select(
        "value",
        F.first("value").over(variant_window).alias("canonical_value"),
        "requests",
    )


def _map_renamed_agencies(usage: DataFrame) -> DataFrame:
    code_window = Window.partitionBy("value")
    cumulative_share = F.sum("requests").over(code_window.orderBy("_month")) / F.sum(
        "requests"
    ).over(code_window)
    office_stats = (
        usage.withColumn("_so_far", cumulative_share)
        .groupBy("value", normalize_spelling("agency_name").alias("office"))
        .agg(
            *alias_columns(
                requests=F.sum("requests"),
                since=F.min(F.when(F.col("_so_far") > NOISE_SHARE, F.col("_month"))),
                until=F.min(
                    F.when(F.col("_so_far") >= 1 - NOISE_SHARE, F.col("_month"))
                ),
            )
        )
    )
    office_requests = F.max(F.when(F.isnotnull("office"), F.col("requests")))
    has_office = (office_requests >= OFFICE_MIN_REQUESTS) & (
        office_requests >= F.sum("requests") * OFFICE_MIN_SHARE
    )
    code_stats = office_stats.groupBy("value").agg(
        *alias_columns(
            office=F.when(has_office, most_frequent("office", "requests")),
            requests=F.sum("requests"),
            since=F.min("since"),
            until=F.min("until"),
        )
    )
    # A code without a dominant office gets its own window partition, so it is never merged.
    office_window = Window.partitionBy(
        "office", F.when(F.isnull("office"), F.col("value"))
    )
    latest_code = F.max(F.struct("since", "requests", "value")).over(office_window)
    was_replaced = (F.col("since") < F.col("_newest.since")) & (
        F.col("until") <= F.col("_newest.since")
    )
    canonical = F.when(was_replaced, F.col("_newest.value")).otherwise(F.col("value"))
    return code_stats.withColumn("_newest", latest_code).select(
        "value", canonical.alias("canonical_value"), "requests"
    )
