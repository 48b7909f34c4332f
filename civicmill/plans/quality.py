"""Data quality reports on the results of cleaning and validation."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicmill.cleaning.disposition import quality_columns_for_all
from civicmill.cleaning.lifecycle import (
    STATUS_FLAGS,
    TIMESTAMP_ISSUES,
    TIMESTAMP_COLUMNS,
    clean_lifecycle,
)
from civicmill.cleaning.lots import clean_lots
from civicmill.cleaning.request_fields import (
    INVALID_STATUSES,
    RAW_FIELDS,
    clean_request_fields,
)
from civicmill.cleaning.vocabulary import BOROUGHS
from civicmill.functions.labels import first_matching_label
from civicmill.functions.numbers import percentage
from civicmill.functions.text import is_placeholder
from civicmill.functions.times import UTC_ZONE, utc_date
from civicmill.operators.columns import (
    add_missing_columns,
    alias_columns,
    add_codegen_barrier,
    union_all,
    union_with_label,
)
from civicmill.operators.gates import count_where
from civicmill.operators.profiling import count_by, count_values, profile_columns
from civicmill.operators.ranking import desc_nulls_last_order, get_top_n_per_group
from civicmill.plans.screening import tag_request_ids
from civicmill.plans.silver import match_detail

REQUEST_STATUS_COLUMNS = (
    *INVALID_STATUSES,
    "status",
    "status_date_consistency",
    "lifecycle_quality_status",
)
LOT_STATUS_COLUMNS = (
    "bbl_status",
    "land_use_status",
    "building_class_status",
    "lotarea_status",
    "bldgarea_status",
    "yearbuilt_status",
)


def classify_requests(requests: DataFrame, as_of: datetime) -> DataFrame:
    """Clean every raw request and add its ``quality_status`` and ``quality_reason_codes``.

    The status is quarantined, flagged (usable despite a defect) or accepted. Quarantine tables record
    only the first rule a row fails, whereas this evaluates every rule on every row.
    """
    return classify_tagged_requests(tag_request_ids(requests), as_of)


def classify_tagged_requests(
    tagged: DataFrame, as_of: datetime, zone: str = UTC_ZONE
) -> DataFrame:
    """Like ``classify_requests``, for raw rows that already have a ``quality_reason``, such as quarantined rows."""
    cleaned = clean_request_fields(
        add_codegen_barrier(clean_lifecycle(tagged, as_of, zone))
    )
    return cleaned.withColumns(quality_columns_for_all()).drop("quality_reason")


def build_reconciliation_ledger(classified: DataFrame) -> DataFrame:
    """Return one row of counts reconciling all raw requests. The quarantined count includes duplicates."""
    status = F.col("quality_status")
    return count_where(
        classified,
        input_rows=F.lit(True),
        usable_rows=status != "quarantined",
        accepted_rows=status == "accepted",
        flagged_rows=status == "flagged",
        quarantined_rows=status == "quarantined",
        duplicate_rows=F.array_contains("quality_reason_codes", "duplicate_request_id"),
    )


def build_audit_report(
    silver: DataFrame,
    rejected_requests: DataFrame,
    rejected_lots: DataFrame,
    file_sections: Mapping[str, DataFrame],
) -> DataFrame:
    """Combine a run's reconciliation counts, reason counts, match coverage and ``file_sections`` into one table.

    ``rejected_requests`` holds the quarantined requests, already classified. Output columns: ``section``,
    ``item``, ``records``, ``share_pct`` (match rows) and ``missing_columns`` (file rows).
    """
    statuses = union_all(
        df.select("quality_status", "quality_reason_codes")
        for df in (silver, rejected_requests)
    )
    totals = build_reconciliation_ledger(statuses)
    sections = {
        "ledger": totals.unpivot([], totals.columns, "item", "records"),
        "request_reason": count_by(
            statuses.select(F.explode("quality_reason_codes").alias("item")), "item"
        ),
        "lot_reason": count_by(rejected_lots, F.col("quality_reason").alias("item")),
        "match": compute_match_coverage(silver).selectExpr(
            "match_detail AS item", "requests AS records", "share_pct"
        ),
        **{
            name: df.selectExpr("file_name AS item", "records", "missing_columns")
            for name, df in file_sections.items()
        },
    }
    return add_missing_columns(
        union_with_label("section", sections), ["missing_columns"]
    )


def count_field_defects(requests: DataFrame) -> DataFrame:
    """Return one row of counts of the field-level issues in raw requests."""
    return count_where(
        clean_request_fields(requests),
        total_requests=F.lit(True),
        missing_request_ids=F.col("request_id_status") == "missing",
        invalid_request_ids=F.col("request_id_status") == "invalid",
        missing_bbl=F.col("bbl_status") == "missing",
        invalid_bbl=F.col("bbl_status") == "invalid",
        bbl_join_eligible_count=F.col("bbl_join_eligible"),
        unexpected_borough=F.col("borough_status") == "unexpected",
        invalid_board_numbers=F.col("community_board_status") == "invalid_number",
        special_area_boards=F.col("community_board_status") == "special_area",
        unexpected_board=F.col("community_board_status") == "unexpected",
        missing_zip=F.col("incident_zip_status") == "missing",
        invalid_zip=F.col("incident_zip_status") == "invalid_format",
        missing_complaint_type=F.isnull("complaint_type"),
        missing_complaint_detail=F.isnull("complaint_detail"),
        missing_agency=F.isnull("agency"),
        rows_with_invalid_fields=F.col("has_invalid_field"),
    )


def count_lifecycle_defects(requests: DataFrame, as_of: datetime) -> DataFrame:
    """Return one row counting date and status issues in raw requests, and requests with and without a duration."""
    flags = [
        *(
            f"{column}_{issue}"
            for issue in TIMESTAMP_ISSUES
            for column in TIMESTAMP_COLUMNS
        ),
        "closed_before_created",
        *STATUS_FLAGS,
    ]
    return count_where(
        clean_lifecycle(requests, as_of),
        total_requests=F.lit(True),
        **{flag: F.col(flag) for flag in flags},
        requests_with_resolution_hours=F.isnotnull("resolution_hours"),
        requests_without_resolution_hours=F.isnull("resolution_hours"),
    )


def count_statuses(requests: DataFrame, lots: DataFrame, as_of: datetime) -> DataFrame:
    """Count raw rows per value of each status column added by cleaning."""

    def count_status_values(cleaned: DataFrame, columns: tuple[str, ...]) -> DataFrame:
        return count_values(
            cleaned,
            {name: F.col(name) for name in columns},
            "column_name",
            "status_value",
        )

    with_lifecycle = add_codegen_barrier(clean_lifecycle(requests, as_of))
    counts = {
        "requests": count_status_values(
            clean_request_fields(with_lifecycle), REQUEST_STATUS_COLUMNS
        ),
        "lots": count_status_values(clean_lots(lots), LOT_STATUS_COLUMNS),
    }
    return union_with_label("dataset", counts)


def measure_cleaning_impact(requests: DataFrame) -> DataFrame:
    """Count the values that cleaning changes or leaves null in each categorical column."""
    return profile_columns(
        clean_request_fields(requests),
        ["complaint_type", "complaint_detail", "agency"],
        total_rows=lambda _: F.count("*"),
        null_after=lambda name: F.count_if(F.isnull(name)),
        nulled_by_cleaning=lambda name: F.count_if(
            F.isnull(name) & F.isnotnull(f"{name}_raw")
        ),
        changed=lambda name: F.count_if(F.col(name) != F.col(f"{name}_raw")),
        placeholders_left=lambda name: F.count_if(is_placeholder(name)),
    )


def cleaning_examples(requests: DataFrame, limit: int = 5) -> DataFrame:
    """Return the most common raw values changed by cleaning, with their cleaned values, per request field."""
    return get_most_common_changes(clean_request_fields(requests), limit)


def get_most_common_changes(cleaned: DataFrame, limit: int = 5) -> DataFrame:
    """Like ``cleaning_examples``, for requests that are already cleaned."""

    def build_change_struct(field: str) -> Column:
        raw, clean = F.col(f"{field}_raw"), F.col(field)
        example = F.struct(
            *alias_columns(column_name=F.lit(field), raw_value=raw, clean_value=clean)
        )
        return F.when(~raw.eqNullSafe(clean), example)

    changes = F.array(
        *(build_change_struct(raw.removesuffix("_raw")) for raw in RAW_FIELDS.values())
    )
    changed = cleaned.select(F.inline(changes)).filter(F.isnotnull("column_name"))
    counts = count_by(changed, "column_name", "raw_value", "clean_value")
    examples = get_top_n_per_group(
        counts,
        limit,
        desc_nulls_last_order("records", "raw_value"),
        within=["column_name"],
    )
    return examples.select(
        "column_name", "place", "raw_value", "clean_value", "records"
    )


def count_closing_states(requests: DataFrame, as_of: datetime) -> DataFrame:
    """Count raw requests by standardized status and closing date state.

    A closing time before creation on the same day usually means it was truncated to midnight, not misdated.
    """
    is_closed_before_created = F.col("closed_before_created")
    state_conditions = {
        "missing": F.col("closed_at_missing"),
        "unreadable": F.col("closed_at_parse_failed"),
        "placeholder": F.col("closed_at_before_1900"),
        "future": F.col("closed_at_is_future"),
        "creation_unknown": F.isnull("created_at"),
        "reversed_same_day": is_closed_before_created
        & (utc_date("closed_at") == utc_date("created_at")),
        "reversed_earlier_day": is_closed_before_created,
        "at_creation": F.col("closed_at") == F.col("created_at"),
    }
    closing_state = first_matching_label(
        state_conditions, otherwise="after_creation"
    ).alias("closing_state")
    return count_by(clean_lifecycle(requests, as_of), "status", closing_state)


def find_borough_conflicts(requests: DataFrame) -> DataFrame:
    """Count usable requests whose valid borough differs from the one implied by their community board or BBL."""
    implied_boroughs = {
        "community_board": F.substr("community_board", F.lit(4)),
        "bbl": F.get(F.lit(list(BOROUGHS)), F.left("bbl", F.lit(1)).cast("int") - 1),
    }
    counts = count_by(requests, "borough", *alias_columns(**implied_boroughs))
    return (
        counts.unpivot(
            ["borough", "records"],
            list(implied_boroughs),
            "evidence",
            "implied_borough",
        )
        .filter(
            F.col("borough").isin(*BOROUGHS)
            & (F.col("borough") != F.col("implied_borough"))
        )
        .groupBy("evidence", "borough", "implied_borough")
        .agg(F.sum("records").alias("requests"))
    )


def count_quarantine_reasons(quarantines: Mapping[str, DataFrame]) -> DataFrame:
    """Count rejected rows by quarantine table and reason."""
    return union_with_label(
        "quarantine",
        {name: count_by(df, "quality_reason") for name, df in quarantines.items()},
    )


def compute_match_coverage(silver: DataFrame) -> DataFrame:
    """Count Silver requests that matched a lot, and unmatched requests by reason. Returns at most four rows."""
    detail = match_detail().alias("match_detail")
    counts = silver.groupBy(detail, "lot_match_status").agg(
        F.count("*").alias("requests")
    )
    return counts.withColumn(
        "share_pct",
        percentage("requests", F.sum("requests").over(Window.partitionBy())),
    )
