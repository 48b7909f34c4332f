"""Clean and validate tax lot keys, codes and measures."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicmill.cleaning import vocabulary
from civicmill.cleaning.request_fields import parse_lot_key
from civicmill.functions.labels import (
    all_matching_labels,
    decode,
    first_matching_label,
    validation_status,
)
from civicmill.functions.numbers import parse_count
from civicmill.functions.text import (
    is_blank,
    keep_matching,
    is_full_match,
    trim_to_null,
    upper_case,
)
from civicmill.operators.columns import (
    derive_columns,
    add_missing_columns,
    preserve_raw_columns,
)
from civicmill.operators.gates import require_columns
from civicmill.sources.schemas import LOTS

# Source column -> column that preserves its raw value.
RAW_FIELDS = {
    "bbl": "bbl_raw",
    "borough": "borough_raw",
    "landuse": "land_use_raw",
    "bldgclass": "building_class_raw",
    "lotarea": "lotarea_raw",
    "bldgarea": "bldgarea_raw",
    "yearbuilt": "yearbuilt_raw",
    "tax_block": "tax_block_raw",
    "tax_lot": "tax_lot_raw",
}

# Source column -> output column for counts and optional areas.
COUNT_COLUMNS = {
    "unitsres": "residential_units",
    "unitstotal": "total_units",
    "numbldgs": "number_of_buildings",
}
OPTIONAL_AREA_COLUMNS = {
    "resarea": "residential_area_sqft",
    "comarea": "commercial_area_sqft",
}

# Source column -> output column for location fields, which may be absent from an export.
LOCATION_COLUMNS = {
    "address": "property_address",
    "postcode": "property_postcode",
    "tax_block": "tax_block",
    "tax_lot": "tax_lot",
}

LOT_MEASURES = (*COUNT_COLUMNS.values(), "lotarea", "bldgarea", "yearbuilt")
LOT_ATTRIBUTES = ("borough", "land_use", "building_class", *LOT_MEASURES)


def clean_lots(lots: DataFrame) -> DataFrame:
    """Validate the lot key, normalize coded fields and parse numeric measures.

    Unparseable values become null, never zero. No range checks are applied, because outliers such
    as very large areas and very old buildings are often legitimate.
    """
    require_columns(lots, LOTS.required, "the lots")
    return derive_columns(
        preserve_raw_columns(
            add_missing_columns(lots, OPTIONAL_AREA_COLUMNS | LOCATION_COLUMNS),
            RAW_FIELDS,
        ),
        _lot_rules(),
    )


def land_use_name(code_column: str) -> Column:
    """Return the display name for a land-use code, or null if the code is unknown."""
    return decode(F.col(code_column), vocabulary.LAND_USE_NAMES)


def unit_band(units_column: str) -> Column:
    """Return a property's size band based on its residential unit count."""
    units = F.col(units_column)
    bands = {
        "unknown": units.isNull(),
        "0 (non-res)": units == 0,
        "1-2": units <= 2,
        "3-10": units <= 10,
        "11-50": units <= 50,
    }
    return first_matching_label(bands, otherwise="51+")


def quality_flags() -> Column:
    """Return a sorted array of flags for a cleaned lot's invalid, missing or inconsistent measures."""
    residential_units = F.col("residential_units")
    building_area = F.col("bldgarea")
    flags = {
        **{
            f"invalid_{name}": F.col(f"{name}_status") == "invalid"
            for name in LOT_MEASURES
        },
        "no_year_built": F.isnull("yearbuilt"),
        "no_building_area": building_area.isNull() | (building_area == 0),
        "homes_without_area": (residential_units > 0) & (building_area == 0),
        "residential_exceeds_total": residential_units > F.col("total_units"),
    }
    return all_matching_labels(flags)


@cache
def _lot_rules() -> tuple[dict[str, Column], ...]:
    land_use = F.trim("land_use_raw")
    year = F.trim("yearbuilt_raw")
    is_year_missing = is_blank(year) | is_full_match(year, vocabulary.ALL_ZEROS_PATTERN)
    cleaned_columns = {
        "bbl": parse_lot_key("bbl_raw"),
        "borough": decode(upper_case("borough_raw"), vocabulary.BOROUGH_BY_CODE),
        "land_use": F.when(land_use.isin(*vocabulary.LAND_USE_NAMES), land_use),
        "building_class": upper_case("building_class_raw"),
        **{
            name: parse_count(source, signed=True)
            for source, name in COUNT_COLUMNS.items()
        },
        "lotarea": parse_count("lotarea_raw"),
        "bldgarea": parse_count("bldgarea_raw"),
        **{name: parse_count(source) for source, name in OPTIONAL_AREA_COLUMNS.items()},
        "yearbuilt": F.when(
            ~is_year_missing,
            keep_matching(year, vocabulary.YEAR_PATTERN).try_cast("long"),
        ),
        **{name: trim_to_null(source) for source, name in LOCATION_COLUMNS.items()},
    }
    status_columns = {
        **{
            f"{name}_status": validation_status(f"{name}_raw", name)
            for name in ("bbl", "land_use", "lotarea", "bldgarea")
        },
        **{
            f"{name}_status": validation_status(source, name)
            for source, name in COUNT_COLUMNS.items()
        },
        "building_class_status": first_matching_label(
            {"missing": F.isnull("building_class")}, otherwise="present"
        ),
        "yearbuilt_status": first_matching_label(
            {"missing": is_year_missing, "valid": F.isnotnull("yearbuilt")}, "invalid"
        ),
    }
    return cleaned_columns, status_columns
