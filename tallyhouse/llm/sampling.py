"""Bounded samples for model fitting. Sampling hashes each row's id, so it is deterministic across runs and retries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import xxhash64


def uniform_hash(key: str) -> Column:
    """Hash the `key` column to a uniformly distributed value between 0 and 1."""
    return xxhash64(key) / 2.0**64 + 0.5


def oversampling_fraction(sample_size: int, row_count: int) -> float:
    """Return a sampling fraction that selects at least `sample_size` of `row_count` rows with high probability."""
    return (1.3 * sample_size + 50) / max(row_count, 1)


def bottom_k_sample(df: DataFrame, key: str, sample_size: int) -> DataFrame:
    """Return the `sample_size` rows with the smallest key hashes, prefiltering so that few extra rows are shuffled."""
    return (
        df.filter(uniform_hash(key) <= oversampling_fraction(sample_size, df.count()))
        .orderBy(uniform_hash(key), key)
        .limit(sample_size)
    )
