"""Filter rows using position bitmaps, which at one bit per row are far cheaper to broadcast than keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicmill.operators.columns import alias_columns
from civicmill.operators.joins import Lookup, get_broadcast_limit, estimate_total_bytes
from civicmill.sources.scratch import store, materialize_with_metrics

BLOCK_COLUMNS = ("_file", "_block")
POSITION_COLUMNS = (*BLOCK_COLUMNS, "_bit")


def row_position_columns() -> list[Column]:
    """Return the file, block and bit columns that identify each row of a Parquet scan."""
    return _bitmap_position_columns(
        F.col("_metadata.file_path"), F.col("_metadata.row_index")
    )


def build_position_bitmaps(df: DataFrame, *passthrough_cols: str) -> Lookup:
    """Aggregate ``row_position_columns`` into one bitmap per file block.

    ``passthrough_cols`` must be constant within each file.
    """
    bitmaps = df.groupBy(*BLOCK_COLUMNS, *passthrough_cols).agg(
        F.bitmap_construct_agg("_bit").alias("_bitmap")
    )
    size = estimate_total_bytes(bitmaps) + F.coalesce(
        F.sum(F.octet_length("_bitmap")), F.lit(0)
    )
    materialized, metrics = materialize_with_metrics(bitmaps, "positions", size=size)
    return Lookup(materialized, BLOCK_COLUMNS, metrics["size"])


def exclude_positions(df: DataFrame, bitmaps: Lookup) -> DataFrame:
    """Return the rows whose position (see ``row_position_columns``) is not set in ``bitmaps``."""
    return _filter_by_bitmap(df, bitmaps, marked=False)


def split_by_bloom_filter(
    df: DataFrame, lookup: Lookup
) -> tuple[DataFrame, DataFrame] | None:
    """Split ``df``, without shuffling it, into definite non-matches and possible matches for the lookup's keys.

    Uses a single-hash Bloom filter 1/16 the size of the lookup, with fewer than 1/30 of its bits
    set. Returns None if even the filter is too large to broadcast.
    """
    num_bits = lookup.size_bytes // 2 + 1
    if num_bits // 8 > get_broadcast_limit(df.sparkSession):
        return None
    position_cols = _bitmap_position_columns(
        F.lit(""), F.pmod(F.xxhash64(*lookup.keys), num_bits)
    )
    bitmaps = build_position_bitmaps(lookup.table.select(*position_cols))
    hashed = df.select("*", *position_cols)
    return (
        (
            _filter_by_bitmap(hashed, bitmaps, marked=False),
            _filter_by_bitmap(hashed, bitmaps, marked=True),
        )
        if bitmaps.is_small()
        else None
    )


def anti_join_keys(df: DataFrame, excluded_keys: Lookup, spread_by: str) -> DataFrame:
    """Anti-join wide rows that are read several times, shuffling only those a Bloom filter cannot rule out."""
    if excluded_keys.is_small():
        return excluded_keys.join(df, "left_anti", spread_by=spread_by)
    unmatched, candidates = split_by_bloom_filter(df, excluded_keys) or (
        df.limit(0),
        df,
    )
    return unmatched.unionByName(
        store(
            excluded_keys.join(candidates, "left_anti", spread_by=spread_by), "wanted"
        )
    )


def _bitmap_position_columns(file: Column, index: Column) -> list[Column]:
    return alias_columns(
        _file=file,
        _block=F.bitmap_bucket_number(index + 1),
        _bit=F.bitmap_bit_position(index + 1),
    )


def _filter_by_bitmap(df: DataFrame, bitmaps: Lookup, marked: bool) -> DataFrame:
    bit = F.col("_bit").cast("int")
    byte = F.conv(
        F.hex(F.substring("_bitmap", F.shiftright(bit, 3) + 1, 1)), 16, 10
    ).cast("int")
    is_set = F.getbit(byte, bit % 8).eqNullSafe(1)
    return (
        bitmaps.join(df, spread_by=None)
        .filter(is_set == marked)
        .drop(*POSITION_COLUMNS, *bitmaps.table.columns)
    )
