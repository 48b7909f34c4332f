"""Match requests to lots by street address, since many requests have no lot key.

Address matches are less reliable than key matches, so they are only suggestions for review.
The silver layer never uses them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicmill.cleaning.vocabulary import ZIP_CODE_PATTERN
from civicmill.functions.text import keep_matching, normalize_whitespace
from civicmill.operators.columns import alias_columns
from civicmill.operators.duplicates import drop_non_unique_keys
from civicmill.operators.joins import Lookup


def match_lots_by_address(requests: DataFrame, lots: DataFrame) -> DataFrame:
    """Return usable requests whose ``address`` matches exactly one usable lot, with its key as ``suggested_bbl``."""
    lot_addresses = lots.select(
        *alias_columns(
            address=_normalize_address("address", "postcode"),
            suggested_bbl=F.col("bbl"),
        )
    )
    address_lookup = Lookup.of(
        drop_non_unique_keys(lot_addresses, "address"), "address"
    )
    requests_with_address = requests.withColumn(
        "address", _normalize_address("incident_address", "incident_zip")
    )
    return address_lookup.join(requests_with_address, "inner", spread_by="request_id")


def suggest_missing_lots(requests: DataFrame, lots: DataFrame) -> DataFrame:
    """Suggest a lot for each request with a missing or invalid lot key and a unique address match."""
    matched = match_lots_by_address(requests.filter(F.isnull("bbl")), lots)
    return matched.select("request_id", "bbl_status", "address", "suggested_bbl")


def _normalize_address(street_address: str, zip_code: str) -> Column:
    """Build a normalized join key from the street address and ZIP code, or null if either is invalid."""
    return F.concat(
        F.upper(normalize_whitespace(street_address)),
        F.lit(", "),
        keep_matching(F.trim(zip_code), ZIP_CODE_PATTERN),
    )
