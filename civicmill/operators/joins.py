"""Broadcast and salted joins against lookup tables whose size is not known in advance."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from civicmill.session import get_heap_bytes, get_shuffle_partitions
from civicmill.sources.scratch import materialize_with_metrics

BROADCAST_LIMIT_SETTING = "spark.civicmill.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 256 * 1024 * 1024

# Per-row overhead in a broadcast hash table, and the maximum per-value size excluding
# string contents.
ROW_BYTES = 48
VALUE_BYTES = 16

# Keys with at most this many rows are never split by salting.
MIN_ROWS_PER_SALT = 100


@dataclass(frozen=True)
class Lookup:
    """A lookup table with its join keys and a measured upper bound on its in-memory size.

    Small tables are broadcast to avoid shuffling the other side. Large tables use a shuffle join
    that salts the other side's hot keys, including null, to spread them across tasks.
    """

    table: DataFrame
    keys: tuple[str, ...]
    size_bytes: int

    @classmethod
    def of(cls, table: DataFrame, *keys: str) -> Lookup:
        """Create a lookup by materializing the table and estimating its size."""
        materialized, metrics = materialize_with_metrics(
            table, "lookup", size=estimate_total_bytes(table)
        )
        return cls(materialized, keys, metrics["size"])

    def is_empty(self) -> bool:
        return self.size_bytes == 0

    def is_small(self) -> bool:
        """Return whether the table fits within the broadcast limit."""
        return self.size_bytes <= get_broadcast_limit(self.table.sparkSession)

    def renamed(self, **new_names: str) -> Lookup:
        """Return a copy with renamed columns, so the lookup can be joined a second time."""
        keys = tuple(new_names.get(key, key) for key in self.keys)
        return Lookup(self.table.withColumnsRenamed(new_names), keys, self.size_bytes)

    def join(
        self,
        df: DataFrame,
        how: str = "left",
        *,
        spread_by: str | None,
        counted_in: str | None = None,
    ) -> DataFrame:
        """Join ``df`` to the lookup table; ``how`` is left, inner, left_semi or left_anti.

        ``spread_by`` is the column used to salt hot keys and should vary within a key. Pass None if
        the keys are not skewed. ``counted_in`` is a lookup column with precomputed row counts per
        key, which avoids an extra aggregation over ``df``.
        """
        if self.is_small():
            return df.join(F.broadcast(self.table), list(self.keys), how)
        if spread_by is None:
            return df.join(self.table, list(self.keys), how)
        return self.shuffle_join(df, how, spread_by=spread_by, counted_in=counted_in)

    def shuffle_join(
        self, df: DataFrame, how: str, *, spread_by: str, counted_in: str | None = None
    ) -> DataFrame:
        """Force a salted shuffle ``join``, for a table that scales with ``df`` and isn't worth broadcasting."""
        key_hash = F.xxhash64(*self.keys).alias("_busy_key")
        key_counts = (
            self.table.select(key_hash, counted_in)
            if counted_in
            else df.groupBy(key_hash).count()
        )
        return _salted_join(
            df, self, key_counts.toDF("_busy_key", "count"), how, spread_by
        )


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum lookup size to broadcast, in bytes, or -1 if broadcast joins are disabled.

    Unless configured explicitly, the limit is capped at 1/16 of the heap in which the broadcast is built.
    """
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return -1
    default = min(DEFAULT_BROADCAST_LIMIT, get_heap_bytes(spark) // 16)
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(default)))


def estimate_total_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression for an upper bound on the DataFrame's uncompressed size."""
    value_sizes = (
        _estimate_value_bytes(F.col(field.name), field.dataType) for field in df.schema
    )
    return F.coalesce(F.sum(sum(value_sizes, F.lit(ROW_BYTES))), F.lit(0))


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column | int:
    if isinstance(data_type, StringType):
        return F.coalesce(F.octet_length(value), F.lit(0)) + VALUE_BYTES
    if isinstance(data_type, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            VALUE_BYTES,
        )
    if isinstance(data_type, ArrayType):
        array_bytes = F.aggregate(
            value,
            F.lit(0),
            lambda acc, x: acc + _estimate_value_bytes(x, data_type.elementType),
        )
        return F.coalesce(array_bytes, F.lit(0)) + VALUE_BYTES
    return VALUE_BYTES


def _salted_join(
    df: DataFrame, lookup: Lookup, key_counts: DataFrame, how: str, spread_by: str
) -> DataFrame:
    """Shuffle join that salts hot keys and replicates their lookup rows for every salt value.

    With P shuffle partitions, each salt covers 1/(4P) of the rows of all frequent keys. Fewer than
    4P keys can exceed that, which bounds both the hot key broadcast and the replicated lookup rows.
    The salt is derived from a row's content and input partition, so duplicate rows are also spread
    out and task retries assign the same salts.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    key_hash = F.xxhash64(*lookup.keys)
    key_counts = key_counts.filter(F.col("count") > MIN_ROWS_PER_SALT)
    frequent_keys, metrics = materialize_with_metrics(
        key_counts, "frequent-keys", rows=F.sum("count")
    )
    rows_per_salt = max(
        (metrics["rows"] or 0) / (4 * num_partitions), MIN_ROWS_PER_SALT
    )
    hot_keys = frequent_keys.filter(F.col("count") > rows_per_salt)
    salt_counts = F.broadcast(
        hot_keys.select(
            "_busy_key", F.ceil(F.col("count") / rows_per_salt).alias("_slices")
        )
    )
    num_salts = F.coalesce("_slices", F.lit(1))

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = side.join(
            salt_counts, key_hash == F.col("_busy_key"), "left"
        )
        return with_salt_counts.withColumn("_slice", salt).drop("_busy_key", "_slices")

    salted = add_salt(
        df, F.pmod(F.xxhash64(spread_by, F.spark_partition_id()), num_salts)
    )
    replicated = add_salt(
        lookup.table, F.explode(F.sequence(F.lit(0).cast("long"), num_salts - 1))
    )
    return salted.join(replicated, [*lookup.keys, "_slice"], how).drop("_slice")
