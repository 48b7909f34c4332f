"""Column expressions for rule-based labels and static code lookups."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from civicmill.functions.text import is_blank


def first_matching_label(
    rules: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first matching rule. Null conditions are treated as false."""
    (label, condition), *remaining_rules = rules.items()
    case_expr = F.when(condition, label)
    for label, condition in remaining_rules:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)


def all_matching_labels(rules: Mapping[str, Column]) -> Column:
    """Return the labels of all matching rules as a sorted array."""
    return F.array_compact(
        F.array(*(F.when(rules[label], label) for label in sorted(rules)))
    )


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical OR."""
    return reduce(or_, conditions)


def validation_status(
    raw_column: str, cleaned_column: str, invalid: str = "invalid"
) -> Column:
    """Classify a field as missing, valid or invalid, assuming that cleaning sets invalid values to null."""
    return first_matching_label(
        {"missing": is_blank(raw_column), "valid": F.isnotnull(cleaned_column)},
        otherwise=invalid,
    )


def decode(code: Column, mapping: Mapping) -> Column:
    """Look up a code in ``mapping``, returning null for a null or unknown code."""
    return F.try_element_at(
        F.create_map(*(F.lit(item) for entry in mapping.items() for item in entry)),
        code,
    )


def most_frequent(value_column: str, weight_column: str) -> Column:
    """Aggregate to the non-null value with the highest row weight, breaking ties by lowest value."""
    candidate = F.when(
        F.isnotnull(value_column),
        F.struct(
            (-F.col(weight_column)).alias("rank"), F.col(value_column).alias("value")
        ),
    )
    return F.min(candidate)["value"]
