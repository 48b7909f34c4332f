"""Change detection between two snapshots of a table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicmill.functions.labels import all_matching_labels, first_matching_label
from civicmill.operators.columns import alias_columns


def diff_rows(
    old_df: DataFrame, new_df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return one row per added, removed or changed key, listing ``changed_columns`` for changed keys.

    The key must be unique and non-null in both DataFrames.
    """
    old, new = F.col("_old"), F.col("_new")
    values = F.struct(*columns)
    joined_df = old_df.select(key, values.alias("_old")).join(
        new_df.select(key, values.alias("_new")), key, "full"
    )
    in_both = old.isNotNull() & new.isNotNull()
    return joined_df.filter(~old.eqNullSafe(new)).select(
        key,
        *alias_columns(
            change=first_matching_label(
                {"added": old.isNull(), "removed": new.isNull()}, otherwise="changed"
            ),
            changed_columns=all_matching_labels(
                {name: in_both & ~old[name].eqNullSafe(new[name]) for name in columns}
            ),
        ),
    )
