"""Sampling helpers for development and exploration."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sample_by_key(
    df: DataFrame, key: Column | str, percent: int | None = None
) -> DataFrame:
    """Sample roughly the given percentage of rows by the key's MD5 hash, or return all if ``percent`` is None.

    Selection depends only on the key, so it is reproducible across runs and in other tools, and a
    larger percentage selects a superset.
    """
    if percent is None:
        return df
    if not 0 <= percent <= 100:
        raise ValueError(f"The percentage must be between 0 and 100, not {percent}.")
    hash_prefix = F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("long")
    return df.filter(hash_prefix % 100 < percent)


def sample_at_random(
    df: DataFrame, fraction: float, seed: int, limit: int | None = None
) -> DataFrame:
    """Sample each row with probability ``fraction``, returning at most ``limit`` rows if set.

    The sample is reproducible for the same seed and input files.
    """
    sample = df.sample(withReplacement=False, fraction=fraction, seed=seed)
    return sample if limit is None else sample.limit(limit)
