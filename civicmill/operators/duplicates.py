"""Two policies for duplicate keys: keep one row per key, or reject all rows that share a key.

Exports have wide rows and few duplicates, so deduplication starts with a key-only pass to find the
duplicate keys. If those keys, or a Bloom filter of them, can be broadcast, only the matching rows
are compared and shuffled. Otherwise, all rows go through one scan and one shuffle.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from civicmill.operators.columns import alias_columns
from civicmill.operators.joins import Lookup
from civicmill.operators.positions import split_by_bloom_filter
from civicmill.session import get_shuffle_partitions

# A key with at most this many rows can be sorted in one task and is never treated as hot.
MAX_DUPLICATES_PER_TASK = 10_000

# Number of salt values per shuffle partition for a hot key.
SALTS_PER_PARTITION = 8


class DuplicateSplit(NamedTuple):
    """Input split into rows known to have a unique key (``clear``) and duplicate candidates (``doubtful``).

    ``hot_hashes`` holds the hashes of hot keys, which have more than one task's share of the rows.
    """

    key: str
    clear: DataFrame
    doubtful: DataFrame
    all_rows: int
    clear_rows: int
    hot_hashes: list[int]


def get_first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return the first row for each key, ordered by ``order_by``.

    Spark also applies the ``row_number = 1`` filter before the shuffle, so at most one row per key
    is shuffled from each input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_position", row_number).filter("_position = 1").drop("_position")
    )


def split_duplicate_candidates(
    df: DataFrame,
    key: str,
    extra_condition: Column | bool = False,
    max_copies: int = MAX_DUPLICATES_PER_TASK,
) -> DuplicateSplit:
    """Split off rows that have a null or duplicate key or match ``extra_condition``, which should rarely hold."""
    key_hash = F.xxhash64(key)
    key_count = F.col("_copies")
    observation = Observation()
    key_stats_df = df.groupBy(key_hash.alias("_hash")).agg(
        *alias_columns(
            _copies=F.count("*"), _doubted=F.bool_or(F.isnull(key) | extra_condition)
        )
    )
    is_unique = (key_count == 1) & ~F.col("_doubted")
    observed_df = key_stats_df.observe(
        observation,
        *alias_columns(
            rows=F.sum(key_count), most=F.max(key_count), clear=F.count_if(is_unique)
        ),
    )
    candidate_keys = Lookup.of(observed_df.filter(~is_unique).drop("_doubted"), "_hash")

    n_rows, max_count, n_unique = (
        observation.get.get(name) or 0 for name in ("rows", "most", "clear")
    )
    skew_threshold = max(n_rows / get_shuffle_partitions(df.sparkSession), max_copies)
    hot_hashes = (
        [
            row["_hash"]
            for row in candidate_keys.table.filter(key_count > skew_threshold).collect()
        ]
        if max_count > skew_threshold
        else []
    )
    hashed_df = df.withColumn("_hash", key_hash)
    if candidate_keys.is_small():
        unique_df, candidates_df = (
            candidate_keys.join(hashed_df, how, spread_by=None)
            for how in ("left_anti", "left_semi")
        )
    elif bloom_split := split_by_bloom_filter(hashed_df, candidate_keys):
        unique_df, candidates_df = bloom_split
        n_unique = n_rows - candidates_df.count()
    else:
        return DuplicateSplit(key, df.limit(0), df, n_rows, 0, hot_hashes)
    return DuplicateSplit(
        key,
        unique_df.drop("_hash"),
        candidates_df.drop("_hash"),
        n_rows,
        n_unique,
        hot_hashes,
    )


def deduplicate_by_key(df: DataFrame, key: str, order_by: Column) -> DataFrame:
    """Keep one row per non-null key: the first by ``order_by``, which may be expensive to compute."""
    split = split_duplicate_candidates(df.filter(F.isnotnull(key)), key)
    return split.clear.unionByName(get_first_per_key(split.doubtful, [key], [order_by]))


def flag_duplicates(
    split: DuplicateSplit, order_by: Column, flag_col: str
) -> DataFrame:
    """Return the candidate rows, with ``flag_col`` false for those that ``deduplicate_by_key`` keeps.

    Hot keys are first ranked per salt. The salt derives from content and input partition, so it is stable
    across task retries. Only the top row per salt goes to the key's final task; null keys stay salted.
    """
    key, candidates_df = split.key, split.doubtful
    n_salts = SALTS_PER_PARTITION * get_shuffle_partitions(candidates_df.sparkSession)

    def add_ranking_columns(df: DataFrame) -> DataFrame:
        salt = F.pmod(F.xxhash64("_order", F.spark_partition_id()), n_salts)
        return df.withColumn("_order", order_by).withColumns(
            {"_slice": salt, flag_col: F.isnull(key)}
        )

    def flag_all_but_first(df: DataFrame, use_salt: Column) -> DataFrame:
        window = Window.partitionBy(key, F.when(use_salt, F.col("_slice"))).orderBy(
            "_order"
        )
        return df.withColumn(
            flag_col, F.col(flag_col) | (F.row_number().over(window) > 1)
        )

    salted_df = add_ranking_columns(candidates_df)
    if split.hot_hashes:
        is_hot = F.xxhash64(key).isin(split.hot_hashes)
        flagged_hot_df = flag_all_but_first(
            add_ranking_columns(candidates_df.filter(is_hot)), use_salt=F.lit(True)
        )
        salted_df = add_ranking_columns(candidates_df.filter(~is_hot)).unionByName(
            flagged_hot_df
        )
    return flag_all_but_first(salted_df, use_salt=F.col(flag_col)).drop(
        "_order", "_slice"
    )


def deduplicate_stream(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream by key, no matter how late the duplicates arrive.

    Streaming ``dropDuplicates`` does no map-side aggregation, so all duplicates of a row would go to
    one task. A first stage, with its own state, reduces them to one row per input partition.
    """
    partially_deduped_df = stream_df.withColumn(
        "_origin", F.spark_partition_id()
    ).dropDuplicates([*keys, "_origin"])
    return partially_deduped_df.drop("_origin").dropDuplicates(list(keys))


def drop_non_unique_keys(df: DataFrame, key: str) -> DataFrame:
    """Keep only rows whose key is non-null and unique."""
    first_values = [
        F.expr(f"first(`{name}`) AS `{name}`") for name in df.columns if name != key
    ]
    return (
        df.groupBy(key)
        .agg(F.count(key).alias("_copies"), *first_values)
        .filter("_copies = 1")
        .drop("_copies")
    )


def flag_non_unique_keys(
    df: DataFrame, key: str, flag_col: str, spread_by: str
) -> DataFrame:
    """Add ``flag_col``, which is true if another row has the same non-null key."""
    duplicate_keys_df = find_duplicate_values(df, F.col(key)).select(
        F.col("value").alias(key), F.lit(True).alias(flag_col)
    )
    return (
        Lookup.of(duplicate_keys_df, key)
        .join(df, spread_by=spread_by)
        .fillna({flag_col: False})
    )


def find_duplicate_values(df: DataFrame, value: Column) -> DataFrame:
    """Return each non-null ``value`` that appears more than once, with its number of ``occurrences``."""
    counts = (
        df.select(value.alias("value"))
        .groupBy("value")
        .agg(F.count("value").alias("occurrences"))
    )
    return counts.filter("occurrences > 1")
