"""Parse numeric strings and round ratios without floating-point error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from civicmill.functions.text import keep_matching

DIGITS_PATTERN = "[0-9]+"
INTEGER_PATTERN = "[+-]?[0-9]+"
GROUPED_DIGITS_PATTERN = "[0-9]{1,3}(?:,[0-9]{3})+"
DECIMAL_PATTERN = r"[+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"

# Wide enough to sum and scale 64-bit integers without overflow.
WIDE_INTEGER_TYPE = "decimal(30,0)"


def parse_count(column: Column | str, signed: bool = False) -> Column:
    """Parse an integer, ignoring commas. Return null for malformed input or 64-bit overflow."""
    text = F.replace(F.trim(column), F.lit(","), F.lit(""))
    return keep_matching(text, INTEGER_PATTERN if signed else DIGITS_PATTERN).try_cast(
        "long"
    )


def parse_decimal(column: Column | str) -> Column:
    """Parse a decimal string as a double. Return null for other input, such as ``NaN`` or ``40,7``."""
    return keep_matching(F.trim(column), DECIMAL_PATTERN).try_cast("double")


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, truncating towards zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def to_hundredths(column: str) -> Column:
    """Convert a number with two decimal places to integer hundredths so that sums are exact."""
    return F.rint(F.col(column) * 100).cast("long")


def rounded_ratio(
    numerator: Column | str, denominator: Column | str, places: int = 2, times: int = 1
) -> Column:
    """Compute ``times * numerator / denominator`` for integer inputs, rounding half away from zero.

    Integer arithmetic keeps the result independent of partitioning and summation order.
    Return null unless the denominator is positive.
    """
    dividend, divisor = (
        _to_column(operand).cast(WIDE_INTEGER_TYPE)
        for operand in (numerator, denominator)
    )
    rounding_offset = F.when(dividend < 0, -divisor).otherwise(divisor)
    scaled_ratio = integer_divide(
        dividend * (2 * times * 10**places) + rounding_offset, divisor * 2
    )
    return F.when(divisor > 0, scaled_ratio / 10**places)


def percentage(part: Column | str, total: Column | str, places: int = 2) -> Column:
    """Return ``part`` as an exactly rounded percentage of ``total``, or null unless ``total`` is positive."""
    return rounded_ratio(part, total, places, times=100)


def _to_column(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column
