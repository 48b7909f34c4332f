"""Pack many short string columns into one to reduce shuffle size."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField

from civicmill.operators.columns import evaluate_once, add_codegen_barrier

SEPARATOR, NULL_MARK = "\x1f", "\x1e"


def with_packed_text(
    df: DataFrame, transform: Callable[[DataFrame], DataFrame], needed: Sequence[str]
) -> DataFrame:
    """Pack all string columns except ``needed``, apply ``transform`` and unpack the result.

    ``transform`` must not read any other string columns, and must append new columns last.

    A shuffled row stores an eight-byte offset and length per string column, which compresses poorly.
    Packing the strings into one delimited value reduces that overhead. Rows that would not round-trip,
    because they contain ``SEPARATOR``, ``NULL_MARK`` or invalid UTF-8, fall back to an array.
    """
    string_fields = [
        field
        for field in df.schema
        if field.dataType == StringType() and field.name not in needed
    ]
    if not string_fields:
        return transform(df)
    packed = pack_columns(df, string_fields, "_packed")
    transformed = transform(packed)
    added_cols = [name for name in transformed.columns if name not in packed.columns]
    return unpack_columns(
        transformed, string_fields, "_packed", [*df.columns, *added_cols]
    )


def get_packable_fields(df: DataFrame) -> list[StructField]:
    """Return the string and long fields, whose values round-trip through a string cast."""
    return [
        field for field in df.schema if field.dataType in (StringType(), LongType())
    ]


def pack_columns(
    df: DataFrame, fields: Sequence[StructField], packed_col: str
) -> DataFrame:
    """Replace ``fields`` with one delimited string, plus a fallback array for rows that would not round-trip.

    The fields must be packable (see ``get_packable_fields``). Column pruning still applies: the
    source fields are not read if neither output column is used.
    """
    names = [field.name for field in fields]
    other_cols = [_quote_identifier(name) for name in df.columns if name not in names]
    string_array = F.array(
        *(F.col(_quote_identifier(name)).cast("string") for name in names)
    )
    values = F.col("_values")
    concatenated = F.col("_plain")
    is_packable = (
        F.is_valid_utf8(concatenated)
        & ~concatenated.contains(SEPARATOR)
        & ~concatenated.contains(NULL_MARK)
    )
    return (
        add_codegen_barrier(df.select(*other_cols, string_array.alias("_values")))
        .withColumn("_plain", F.array_join(values, " "))
        .withColumn(
            packed_col, F.when(is_packable, F.array_join(values, SEPARATOR, NULL_MARK))
        )
        .select(
            *other_cols,
            packed_col,
            F.when(F.isnull(packed_col), values).alias(f"{packed_col}_values"),
        )
    )


def unpack_columns(
    df: DataFrame,
    fields: Sequence[StructField],
    packed_col: str,
    columns: Sequence[str],
) -> DataFrame:
    """Restore the ``fields`` that ``pack_columns`` stored in ``packed_col``, and select ``columns``."""
    split_values = F.transform(
        F.split(packed_col, SEPARATOR), lambda part: F.when(part != NULL_MARK, part)
    )
    with_values = df.withColumn(
        "_values", evaluate_once(F.coalesce(f"{packed_col}_values", split_values))
    )
    restored = {
        field.name: F.get("_values", i).cast(field.dataType)
        for i, field in enumerate(fields)
    }
    return with_values.select(
        *(
            restored[name].alias(name) if name in restored else _quote_identifier(name)
            for name in columns
        )
    )


def _quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"
