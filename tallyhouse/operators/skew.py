"""Hot key detection and skew-aware joins."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    count,
    desc,
    explode,
    inline,
    least,
    lit,
    map_from_entries,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from tallyhouse.operators.frames import (
    join_null_safe,
    literal_structs,
    estimate_scan_bytes,
)

# A lookup table is broadcast if the Parquet size of its selected columns is within this limit.
MAX_BROADCAST_BYTES = 16 * 2**20

# Maximum salt buckets per hot key in a shuffle join, enough that no bucket holds over 0.1% of the rows.
MAX_SALT_BUCKETS = 1000

# A key is hot if it occurs at least this often in the sample. It gets one salt bucket per sampled occurrence.
_HOT_KEY_THRESHOLD = 8
_SAMPLE_FRACTION = 1 / 32


def find_heavy_hitters(
    rows: DataFrame, columns: Sequence[str], share: float
) -> DataFrame:
    """Find the non-null values of each string column that occur in at least `share` of the rows, in a single pass.

    The frequent-items sketch never undercounts, so there are no false negatives. It is sized to overcount by less
    than a tenth of `share`, so values within that margin below the threshold may also be returned.
    """
    max_heavy_hitters = math.ceil(1 / share)
    top_k = lit(2 * max_heavy_hitters)
    max_tracked = lit(40 * max_heavy_hitters)
    return (
        rows.agg(
            count("*").alias("row_count"),
            *(
                call_function("approx_top_k", col(name), top_k, max_tracked).alias(name)
                for name in columns
            ),
        )
        .unpivot("row_count", list(columns), "field_name", "commonest")
        .select(
            "field_name",
            "row_count",
            inline("commonest").alias("field_value", "row_estimate"),
        )
        .filter(
            col("field_value").isNotNull()
            & (col("row_estimate") / col("row_count") >= share)
        )
        .drop("row_count")
    )


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Run a null-safe inner or left (outer, semi or anti) shuffle join that spreads hot keys across tasks.

    Hot keys are detected by sampling the key columns, which affects the plan but never the result. Their rows are
    salted, and the matching `table` rows are replicated for every salt value. If `rows` is expensive to compute,
    pass a materialized table with the same keys as `keys_from`.
    """
    on = [on] if isinstance(on, str) else list(on)
    key_hash = xxhash64(*on)
    hot_hashes = _sample_hot_hashes(rows if keys_from is None else keys_from, key_hash)
    if not hot_hashes:
        return join_null_safe(rows, table, on, how)
    hash_counts = map_from_entries(
        literal_structs(hot_hashes.items(), hash="bigint", sightings="bigint")
    )
    num_salts = when(
        key_hash.isin(*hot_hashes), least(hash_counts[key_hash], lit(MAX_SALT_BUCKETS))
    ).otherwise(1)
    # The partition ID spreads out even exact duplicates and, unlike a random salt, is stable across task retries.
    salted = rows.withColumn(
        "_salt", pmod(F.hash(spark_partition_id(), *rows.columns), num_salts)
    )
    replicated = table.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return join_null_safe(salted, replicated, [*on, "_salt"], how).drop("_salt")


def filter_by_keys(
    rows: DataFrame, keys: DataFrame, how: str, keys_from: DataFrame | None = None
) -> DataFrame:
    """Run a semi or anti shuffle join on all columns of `keys`. Null keys never match.

    Each key is shuffled once. Hot keys are few enough to broadcast, so their rows skip the shuffle entirely.
    They are detected as in `salted_join`; pass `keys_from` if `rows` is expensive to compute.
    """
    on = keys.columns
    # Cast before hashing, because equal values of different types hash differently.
    key_hash = xxhash64(
        *(col(name).try_cast(rows.schema[name].dataType) for name in on)
    )
    hot_hashes = _sample_hot_hashes(rows if keys_from is None else keys_from, key_hash)
    if not hot_hashes:
        return rows.join(keys.distinct(), on, how)
    is_hot = key_hash.isin(*hot_hashes)
    hot_key_rows = rows.filter(is_hot).join(
        broadcast(keys.filter(is_hot).distinct()), on, how
    )
    return rows.filter(~is_hot).join(keys.distinct(), on, how).unionByName(hot_key_rows)


def _sample_hot_hashes(rows: DataFrame, key_hash: Column) -> dict[int, int]:
    """Sample the rows and return the most frequent key hashes with their sample counts."""
    sample = rows.select(key_hash.alias("hash")).sample(_SAMPLE_FRACTION, seed=0)
    hot_hashes = (
        sample.groupBy("hash").count().filter(col("count") >= _HOT_KEY_THRESHOLD)
    )
    return dict(hot_hashes.orderBy(desc("count")).take(MAX_SALT_BUCKETS))


def look_up(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join to a materialized lookup table of short values. Broadcast it if small, otherwise use `salted_join`."""
    if estimate_scan_bytes(table) <= MAX_BROADCAST_BYTES:
        return join_null_safe(
            rows, broadcast(table), [on] if isinstance(on, str) else on, how
        )
    return salted_join(rows, table, on, how, keys_from)
