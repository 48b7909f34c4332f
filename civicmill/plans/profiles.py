"""Profile the raw exports to assess data quality before cleaning.

Duplicate rows are counted, and a date is valid only if it matches the export's documented format.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicmill.cleaning import vocabulary
from civicmill.cleaning.lots import COUNT_COLUMNS, LOT_MEASURES, clean_lots
from civicmill.cleaning.request_fields import (
    clean_request_fields,
    has_valid_id,
    parse_lot_key,
    request_id,
)
from civicmill.functions.labels import all_matching_labels, decode, first_matching_label
from civicmill.functions.numbers import (
    DIGITS_PATTERN,
    GROUPED_DIGITS_PATTERN,
    parse_count,
    parse_decimal,
    percentage,
)
from civicmill.functions.text import (
    NOT_APPLICABLE,
    is_blank,
    is_full_match,
    trim_to_null,
    upper_case,
)
from civicmill.functions.times import parse_export_timestamp
from civicmill.operators.columns import (
    evaluate_once,
    alias_columns,
    cross_join_summaries,
    union_with_label,
)
from civicmill.operators.duplicates import find_duplicate_values
from civicmill.operators.gates import count_rows
from civicmill.operators.profiling import count_by, count_values, profile_columns
from civicmill.operators.ranking import (
    desc_nulls_last_order,
    asc_nulls_last_order,
    add_row_numbers,
    get_top_n,
)

DATE_COLUMNS = (
    "created_date",
    "closed_date",
    "due_date",
    "resolution_action_updated_date",
)
LARGE_VALUE_THRESHOLD = 1_000_000

# Number of most frequent values to return; None means no limit.
REQUEST_CATEGORY_LIMITS = {
    "borough": 15,
    "address_type": 15,
    "location_type": 20,
    "problem": 25,
    "agency": 150,
    "status": None,
}
LOT_CATEGORY_LIMITS = {"landuse": 20, "bldgclass": 20}
INVALID_VALUE_LIMITS = {
    "request_bbl": 10,
    "request_zip": 30,
    "board_number": 25,
    "lot_units": None,
}


def summarize_requests(requests_df: DataFrame) -> DataFrame:
    """Return a single-row summary of counts and date ranges for the raw requests."""
    created_at = F.col("_created")
    closed_at = F.col("_closed")
    parsed_df = requests_df.withColumns(
        {
            "_created": parse_export_timestamp(F.col("created_date")),
            "_closed": parse_export_timestamp(F.col("closed_date")),
            "_valid_bbl": parse_lot_key("bbl").isNotNull(),
            "_no_latitude": parse_decimal("latitude").isNull(),
            "_no_longitude": parse_decimal("longitude").isNull(),
        }
    )
    measures = {
        "missing_unique_keys": _count_missing("unique_key"),
        "invalid_unique_key_formats": _count_invalid("unique_key", has_valid_id()),
        "missing_created_dates": _count_missing("created_date"),
        "invalid_created_dates": _count_invalid("created_date", created_at.isNotNull()),
        "missing_closed_dates": _count_missing("closed_date"),
        "invalid_closed_dates": _count_invalid("closed_date", closed_at.isNotNull()),
        "missing_bbls": _count_missing("bbl"),
        "invalid_nonmissing_bbls": _count_invalid("bbl", F.col("_valid_bbl")),
        "valid_format_bbls": F.count_if("_valid_bbl"),
        "missing_status": _count_missing("status"),
        "missing_complaint_type": _count_missing("problem"),
        "missing_agency": _count_missing("agency"),
        "missing_borough": _count_missing("borough"),
        "missing_latitude": F.count_if("_no_latitude"),
        "missing_longitude": F.count_if("_no_longitude"),
        "records_missing_either_coordinate": F.count_if(
            F.col("_no_latitude") | F.col("_no_longitude")
        ),
        "earliest_valid_created_at": F.min(created_at),
        "latest_valid_created_at": F.max(created_at),
        "earliest_valid_closed_at": F.min(closed_at),
        "latest_valid_closed_at": F.max(closed_at),
        "closed_before_created": F.count_if(closed_at < created_at),
    }
    # Run each distinct count as a separate single-column scan to avoid shuffling all measures per distinct value.
    distinct_columns = {
        "distinct_nonblank_complaint_types": "problem",
        "distinct_nonmissing_bbls": "bbl",
    }
    return cross_join_summaries(
        parsed_df.agg(*alias_columns(record_count=F.count("*"), **measures)),
        *(
            requests_df.agg(F.count_distinct(trim_to_null(column)).alias(name))
            for name, column in distinct_columns.items()
        ),
    ).select("record_count", *distinct_columns, *measures)


def summarize_lots(lots_df: DataFrame) -> DataFrame:
    """Return a single-row summary of the raw lots' keys, residential units, building areas and construction years."""

    def build_quality_counts(
        prefix: str, column: str, valid_pattern: str
    ) -> dict[str, Column]:
        trimmed = F.trim(column)
        return {
            f"{prefix}_null": F.count_if(trimmed.isNull()),
            f"{prefix}_empty": F.count_if(trimmed == ""),
            f"{prefix}_zero": F.count_if(
                is_full_match(trimmed, vocabulary.ALL_ZEROS_PATTERN)
            ),
            f"{prefix}_invalid": _count_invalid(
                column, is_full_match(trimmed, valid_pattern)
            ),
        }

    integer_pattern = f"{DIGITS_PATTERN}|{GROUPED_DIGITS_PATTERN}"
    key_measures = {
        "record_count": F.count("*"),
        "unusable_bbls": F.count_if(F.isnull("bbl")),
    }
    value_measures = {
        **build_quality_counts("unitsres", "unitsres", integer_pattern),
        "unitsres_comma_formatted": F.count_if(
            is_full_match(F.trim("unitsres"), GROUPED_DIGITS_PATTERN)
        ),
        **build_quality_counts("bldgarea", "bldgarea_raw", integer_pattern),
        **build_quality_counts(
            "yearbuilt", "yearbuilt_raw", f"0|{vocabulary.YEAR_PATTERN}"
        ),
        "earliest_year": F.min("yearbuilt"),
        "latest_year": F.max("yearbuilt"),
        "max_bldgarea": F.max("bldgarea"),
        "bldgarea_above_million": F.count_if(F.col("bldgarea") > LARGE_VALUE_THRESHOLD),
    }
    return cross_join_summaries(
        clean_lots(lots_df).agg(*alias_columns(**key_measures, **value_measures)),
        count_rows(find_duplicate_keys(lots_df, "bbl"), "repeated_bbls"),
    ).select(*key_measures, "repeated_bbls", *value_measures)


def measure_completeness(df: DataFrame) -> DataFrame:
    """Count the nulls, empty values and N/A placeholders in each string column."""
    return profile_columns(
        df,
        df.columns,
        total_rows=lambda _: F.expr("count(*)"),
        null_values=lambda name: F.expr(f"count_if(`{name}` IS NULL)"),
        empty_values=lambda name: F.expr(f"count_if(trim(`{name}`) = '')"),
        na_values=lambda name: F.expr(f"count_if(trim(`{name}`) IN {NOT_APPLICABLE})"),
    )


def get_top_categories(df: DataFrame, limits: Mapping[str, int | None]) -> DataFrame:
    """Return the most frequent trimmed values of each column in ``limits``, with their share of all rows."""
    categories = {
        name: F.coalesce(trim_to_null(name), F.lit("(missing)")) for name in limits
    }
    counts_df = count_values(df, categories, "column_name", "category")
    ranked_df = add_row_numbers(
        counts_df, desc_nulls_last_order("records", "category"), within=["column_name"]
    )
    total_rows = (
        ranked_df.filter(F.col("column_name") == next(iter(limits)))
        .agg(F.sum("records"))
        .scalar()
    )
    return (
        ranked_df.filter(_within_limit("column_name", limits))
        .withColumn("_all_rows", total_rows)
        .select(
            "column_name",
            "place",
            "category",
            "records",
            percentage("records", "_all_rows").alias("share_pct"),
        )
    )


def count_request_formats(requests_df: DataFrame) -> DataFrame:
    """Count raw requests by the format class of their ID, lot key, community board and ZIP code."""
    board = upper_case("community_board")
    board_classes = {
        "missing": board.isNull(),
        "unspecified": board.contains(vocabulary.UNSPECIFIED),
        "numbered_format": is_full_match(board, vocabulary.BOARD_PATTERN),
    }
    format_classes = {
        "unique_key": _classify_format(
            "unique_key", {"valid": vocabulary.REQUEST_ID_PATTERN}, "invalid"
        ),
        "bbl": _classify_format(
            "bbl", {"valid": vocabulary.LOT_KEY_PATTERN}, "invalid"
        ),
        "community_board": first_matching_label(board_classes, otherwise="unexpected"),
        "incident_zip": _classify_zip("incident_zip"),
    }
    return count_values(requests_df, format_classes, "column_name", "format_class")


def count_lot_formats(lots_df: DataFrame) -> DataFrame:
    """Count raw lots by the format class of their key, count and area columns."""
    number_formats = {
        "valid_integer": DIGITS_PATTERN,
        "comma_formatted": GROUPED_DIGITS_PATTERN,
    }
    format_classes = {
        "bbl": _classify_format(
            "bbl", {"valid": vocabulary.LOT_KEY_PATTERN}, "invalid"
        ),
        **{
            name: _classify_format(name, number_formats, "unexpected")
            for name in (*COUNT_COLUMNS, "lotarea", "bldgarea")
        },
    }
    return count_values(lots_df, format_classes, "column_name", "format_class")


def count_key_lengths(df: DataFrame) -> DataFrame:
    """Count raw rows by lot key validity and length."""
    status = _classify_format(
        "bbl", {"valid_format": vocabulary.LOT_KEY_PATTERN}, "invalid_format"
    )
    return count_by(
        df, *alias_columns(key_status=status, key_length=F.length(trim_to_null("bbl")))
    )


def get_top_invalid_values(
    requests_df: DataFrame,
    lots_df: DataFrame,
    limits: Mapping[str, int | None] = INVALID_VALUE_LIMITS,
) -> DataFrame:
    """Return the most frequent values that fail each format rule. Invalid lot keys are ranked per key length."""
    invalid_request_values = {
        "request_bbl": F.when(F.col("bbl_status") == "invalid", F.col("bbl_raw")),
        "request_zip": F.when(
            _classify_zip("incident_zip_raw") == "unexpected", F.col("incident_zip_raw")
        ),
        "board_number": F.when(
            F.col("community_board_status") == "invalid_number",
            F.col("community_board"),
        ),
    }
    invalid_lot_values = {
        "lot_units": F.when(
            ~is_full_match(F.trim("unitsres"), DIGITS_PATTERN), F.col("unitsres")
        )
    }
    key_length = F.when(
        F.col("rule_name") == "request_bbl", F.length(F.trim("bad_value"))
    )
    counts_df = (
        count_values(
            clean_request_fields(requests_df),
            invalid_request_values,
            "rule_name",
            "bad_value",
        )
        .unionByName(
            count_values(lots_df, invalid_lot_values, "rule_name", "bad_value")
        )
        .filter(F.isnotnull("bad_value"))
        .withColumn("key_length", key_length)
    )
    return (
        add_row_numbers(
            counts_df,
            desc_nulls_last_order("records", "bad_value"),
            within=["rule_name", "key_length"],
        )
        .filter(_within_limit("rule_name", limits))
        .select(
            "rule_name",
            "key_length",
            "place",
            "bad_value",
            F.col("records").alias("occurrences"),
        )
    )


def find_duplicate_keys(df: DataFrame, key_column: str) -> DataFrame:
    """Return every trimmed, non-blank key that occurs more than once, including malformed keys."""
    return find_duplicate_values(df, trim_to_null(key_column)).withColumnRenamed(
        "value", "key_value"
    )


def find_suspicious_requests(requests_df: DataFrame) -> DataFrame:
    """Return raw requests flagged for review, one row per ``finding``, with their source values unchanged."""
    checks = {
        "unexpected_board": F.col("community_board_status") == "unexpected",
        "address_type_bbl": F.trim("address_type") == "BBL",
        "missing_problem": is_blank("problem"),
    }
    cleaned_df = clean_request_fields(requests_df.withColumn("_source", F.struct("*")))
    return cleaned_df.select(
        F.explode(all_matching_labels(checks)).alias("finding"), "_source.*"
    )


def get_requests_by_id(requests_df: DataFrame, request_ids: Sequence[str]) -> DataFrame:
    """Return all raw rows for the given request IDs, including duplicates."""
    return requests_df.filter(request_id().isin(list(request_ids)))


def summarize_date_ranges(requests_df: DataFrame) -> DataFrame:
    """Return each raw date column's range and counts of values that are missing, unparseable or before creation."""
    return profile_columns(
        requests_df.withColumns(
            {f"_{name}": parse_export_timestamp(F.col(name)) for name in DATE_COLUMNS}
        ),
        DATE_COLUMNS,
        missing_values=_count_missing,
        invalid_values=lambda name: _count_invalid(name, F.isnotnull(f"_{name}")),
        earliest_at=lambda name: F.min(f"_{name}"),
        latest_at=lambda name: F.max(f"_{name}"),
        before_created=lambda name: F.count_if(
            F.col(f"_{name}") < F.col("_created_date")
        ),
    )


def count_dates_by_status(requests_df: DataFrame) -> DataFrame:
    """Count non-blank created, due and closed dates per raw status, including unparseable values."""
    date_counts = {
        f"records_with_{name}": F.count(trim_to_null(name))
        for name in ("created_date", "due_date", "closed_date")
    }
    return requests_df.groupBy(trim_to_null("status").alias("status")).agg(
        *alias_columns(total_records=F.count("*"), **date_counts)
    )


def find_extreme_close_dates(requests_df: DataFrame, limit: int = 10) -> DataFrame:
    """Return the raw requests with the earliest and latest closed dates, to expose placeholders and future dates."""
    output_columns = ["unique_key", "problem", "status", "created_date", "closed_date"]
    closed_at = evaluate_once(parse_export_timestamp(F.col("closed_date"))).alias(
        "closed_at"
    )
    closed_df = requests_df.select(*output_columns, closed_at).filter(
        F.isnotnull("closed_at")
    )
    extremes = {
        "oldest": get_top_n(
            closed_df, limit, asc_nulls_last_order("closed_at", *output_columns)
        ),
        "latest": get_top_n(
            closed_df, limit, desc_nulls_last_order("closed_at", *output_columns)
        ),
    }
    return union_with_label("extreme", extremes)


def get_largest_lots(lots_df: DataFrame, limit: int = 10) -> DataFrame:
    """Return the raw lots with the largest building areas."""
    output_columns = ["bbl", "borough", "address", "landuse", "bldgclass", "numbldgs"]
    parsed_df = lots_df.select(
        *output_columns, evaluate_once(parse_count("bldgarea")).alias("building_area")
    )
    return get_top_n(
        parsed_df.filter(F.isnotnull("building_area")),
        limit,
        desc_nulls_last_order("building_area", *output_columns),
    )


def summarize_measure_ranges(lots_df: DataFrame) -> DataFrame:
    """Return each cleaned lot measure's range and counts of null, zero and very large values."""
    return profile_columns(
        clean_lots(lots_df),
        LOT_MEASURES,
        null_values=lambda name: F.count_if(F.isnull(name)),
        zero_values=lambda name: F.count_if(F.col(name) == 0),
        min_nonzero=lambda name: F.min(F.when(F.col(name) != 0, F.col(name))),
        max_value=F.max,
        above_million=lambda name: F.count_if(F.col(name) > LARGE_VALUE_THRESHOLD),
    )


def count_by_construction_year(lots_df: DataFrame) -> DataFrame:
    """Count raw lots by construction year, to expose rounded, very old and impossible years."""
    return count_by(clean_lots(lots_df), "yearbuilt", "yearbuilt_status")


def find_inconsistent_lots(lots_df: DataFrame) -> DataFrame:
    """Count lots with more residential units than total units, and lots with zero floor area.

    Zero-area lots are grouped by land use, and residential ones also by building class.
    """
    has_zero_area = F.col("bldgarea") == 0
    checks = {
        "residential_exceeds_total": (
            F.col("residential_units") > F.col("total_units"),
            F.lit(None).cast("string"),
        ),
        "zero_area_by_land_use": (has_zero_area, F.col("land_use")),
        "zero_area_residential_by_class": (
            has_zero_area & F.col("land_use").isin(*vocabulary.RESIDENTIAL_LAND_USES),
            F.col("building_class"),
        ),
    }
    finding_structs = [
        F.when(
            condition,
            F.struct(*alias_columns(finding=F.lit(name), group_value=group_value)),
        )
        for name, (condition, group_value) in checks.items()
    ]
    findings_df = (
        clean_lots(lots_df)
        .select(F.inline(F.array(*finding_structs)))
        .filter(F.isnotnull("finding"))
    )
    return count_by(findings_df, "finding", "group_value")


def _count_missing(column: str) -> Column:
    return F.count_if(is_blank(column))


def _count_invalid(column: str, is_valid: Column) -> Column:
    return F.count_if(~is_blank(column) & ~is_valid)


def _classify_format(
    column: str, patterns: Mapping[str, str], otherwise: str
) -> Column:
    conditions = {
        name: is_full_match(F.trim(column), pattern)
        for name, pattern in patterns.items()
    }
    return first_matching_label({"missing": is_blank(column), **conditions}, otherwise)


def _classify_zip(column: str) -> Column:
    formats = {
        "five_digit": vocabulary.ZIP_CODE_PATTERN,
        "zip_plus_four": vocabulary.ZIP_PLUS_FOUR_PATTERN,
    }
    return _classify_format(column, formats, "unexpected")


def _within_limit(group_column: str, limits: Mapping[str, int | None]) -> Column:
    return F.col("place") <= F.coalesce(decode(F.col(group_column), limits), "place")
