"""String cleaning helpers. Trimming removes only spaces, so a code containing a tab fails validation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# All case variants of the "not applicable" placeholder.
NOT_APPLICABLE = ("N/A", "N/a", "n/A", "n/a")


def trim_to_null(column: Column | str) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    text = F.trim(column)
    return F.when(text != "", text)


def is_blank(column: Column | str) -> Column:
    """Return whether the string is null, empty or only spaces. Never null."""
    return F.coalesce(F.trim(column), F.lit("")) == ""


def is_placeholder(column: Column | str) -> Column:
    """Return whether the trimmed string is N/A, ignoring case."""
    return F.trim(column).isin(*NOT_APPLICABLE)


def is_full_match(text: Column, pattern: str) -> Column:
    """Return whether the entire string matches the pattern. Unlike ``$``, this rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def keep_matching(text: Column, pattern: str) -> Column:
    """Return the string if it fully matches the pattern, otherwise null."""
    return F.when(is_full_match(text, pattern), text)


def upper_case(column: Column | str) -> Column:
    """Trim and convert to upper case, returning null if blank."""
    return F.upper(trim_to_null(column))


def title_case(column: Column | str) -> Column:
    """Trim and capitalize each space-delimited word, returning null if blank."""
    return F.initcap(trim_to_null(column))


def normalize_whitespace(column: Column | str) -> Column:
    """Collapse consecutive ASCII whitespace to one space and trim, returning null if the result is empty."""
    return trim_to_null(F.regexp_replace(column, r"\s+", " "))


def row_fingerprint(columns: list[str]) -> Column:
    """Return the SHA-256 hash of the columns serialized as JSON, with keys sorted and nulls omitted.

    The hash is unaffected by column order or by whether an optional column is null or absent.
    """
    row_struct = F.expr(f"struct({', '.join(f'`{name}`' for name in sorted(columns))})")
    return F.sha2(F.to_json(row_struct, {"ignoreNullFields": "true"}), 256)
