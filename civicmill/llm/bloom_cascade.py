"""A Bloom filter cascade, built and probed with Spark's built-in functions.

The first level holds the member keys. The second holds the first level's false positives among the rest of
the universe, the third holds the second level's false positives among the members, and so on until a level
has none (Larisch et al., "CRLite", 2017). A key is a member if and only if the first level to reject it is
the second, the fourth and so on. Results are exact for keys in the universe, but not for other keys.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicmill.sources.scratch import materialize_with_metrics

# These give each level a false positive rate of about 1 in 300.
BITS_PER_KEY = 12
NUM_HASHES = 8

# The size of the bitmaps returned by Spark's ``bitmap_construct_agg``.
BITMAP_BITS = 32768


class CascadeTooLargeError(ValueError):
    """Raised when the cascade would exceed the size limit for sending it to every task."""


@dataclass(frozen=True)
class Level:
    """A single Bloom filter, whose bits are embedded in the query plan as a literal."""

    depth: int
    bits: bytes

    @classmethod
    def of(cls, keys: DataFrame, size_bytes: int, depth: int) -> Level:
        """Build a filter from ``keys`` on the executors, collecting only the aggregated bitmaps."""
        positions = F.transform(
            _probe_indices(),
            lambda probe: _bit_position(F.col("key"), depth, probe, size_bytes),
        )
        bucket = F.floor(F.col("place") / BITMAP_BITS)
        bit = F.col("place") % BITMAP_BITS
        bitmaps = (
            keys.select(F.explode(positions).alias("place"))
            .groupBy(bucket)
            .agg(F.bitmap_construct_agg(bit))
        )
        bits = bytearray(size_bytes)
        for index, bitmap in bitmaps.collect():
            bits[index * len(bitmap) : (index + 1) * len(bitmap)] = bitmap
        return cls(depth, bytes(bits[:size_bytes]))

    def contains(self, key: Column) -> Column:
        def is_bit_set(probe: Column) -> Column:
            position = _bit_position(key, self.depth, probe, len(self.bits))
            byte = F.substring(
                F.lit(self.bits), (F.shiftright(position, 3) + 1).cast("int"), 1
            )
            return (
                F.getbit(
                    F.conv(F.hex(byte), 16, 10).cast("int"),
                    position.bitwiseAND(7).cast("int"),
                )
                == 1
            )

        return F.forall(_probe_indices(), is_bit_set)


@dataclass(frozen=True)
class BloomCascade:
    """An exact set membership test for keys from a fixed universe."""

    levels: tuple[Level, ...]

    def contains(self, key: Column) -> Column:
        """Test membership with a ``CASE WHEN`` that short-circuits at the first level to reject the key."""
        is_member = F.when(F.isnull(key), False)
        for level in self.levels:
            is_member = is_member.when(~level.contains(key), level.depth % 2 == 1)
        return is_member.otherwise(len(self.levels) % 2 == 1)


def build_cascade(
    members: DataFrame, universe: DataFrame, max_bytes: int
) -> BloomCascade:
    """Build a cascade from two DataFrames with a ``key`` column. Duplicate and null keys are ignored.

    The universe is scanned once, and only the keys that pass the first level are shuffled. Raises
    ``CascadeTooLargeError`` before building a level that would take the total size above ``max_bytes``.
    """
    included, num_keys = _materialize_distinct_keys(members)
    excluded, levels = universe.select("key"), []
    while num_keys:
        size_bytes = max(num_keys * BITS_PER_KEY // 8, 8)
        if size_bytes + sum(len(level.bits) for level in levels) > max_bytes:
            raise CascadeTooLargeError(
                f"Level {len(levels) + 1} takes the cascade beyond {max_bytes} bytes."
            )
        levels.append(Level.of(included, size_bytes, len(levels)))
        matches = excluded.filter(levels[-1].contains(F.col("key")))
        false_positives = (
            matches.distinct().subtract(included) if len(levels) == 1 else matches
        )
        excluded, (included, num_keys) = included, _materialize_distinct_keys(
            false_positives
        )
    return BloomCascade(tuple(levels))


def _materialize_distinct_keys(keys: DataFrame) -> tuple[DataFrame, int]:
    distinct_keys, metrics = materialize_with_metrics(
        keys.select("key").dropna().distinct(), "keys", rows=F.count("*")
    )
    return distinct_keys, metrics["rows"]


def _probe_indices() -> Column:
    return F.sequence(F.lit(1), F.lit(NUM_HASHES))


def _bit_position(key: Column, depth: int, probe: Column, size_bytes: int) -> Column:
    """Return a probe's bit position. The key is hashed last so that collisions don't carry over to the next level."""
    return F.pmod(F.xxhash64(F.lit(depth), probe, key), 8 * size_bytes)
