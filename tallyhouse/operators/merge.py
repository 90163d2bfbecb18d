"""Building blocks for incremental merges by key."""

from collections.abc import Callable, Sequence
from functools import cached_property, reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    count_if,
    explode,
    expr,
    isnotnull,
    lit,
    max_by,
    struct,
)

from tallyhouse.functions.dates import timestamp_ntz_literal
from tallyhouse.functions.keys import pack_key, unpack_key
from tallyhouse.operators.frames import pushdown_barrier, estimate_scan_bytes
from tallyhouse.operators.skew import filter_by_keys, look_up

# Keys are IDs of at most a few dozen bytes, so this caps the broadcast at about 100 MB.
MAX_BROADCAST_KEYS = 1_000_000

# Maximum number of distinct values pushed down as equality predicates. Above this, a min/max range is used.
MAX_SOUGHT_VALUES = 200

# Up to this size, shuffling a table is cheaper than building a Bloom filter.
MAX_UNSIEVED_BYTES = 2**20

# Splitting rows with a Bloom filter requires extra scans, which only pay off above this size.
MAX_UNSPLIT_BYTES = 4 * 2**20

# This many keys per Bloom filter word gives a false positive rate of about 0.5%. The filter is capped at a broadcast
# of about 100 MB, after which the false positive rate grows with the number of keys.
_KEYS_PER_WORD = 4
_MAX_SIEVE_WORDS = 2_000_000

# Keys are shuffled as one array per block of this many words. Each entry is a single integer: the low 24 bits select
# the key's bits within the word, and the high bits hold the word's offset within the block.
_BLOCK_WORDS = 128

# The duplicate-key Bloom filter is sized for one duplicate per this many bytes of Parquet (a handful of rows).
_BYTES_PER_DUPLICATE = 256


def high_water_mark(rows: DataFrame, stamp: str = "load_timestamp") -> str | None:
    """Return the maximum of the `stamp` column as a string, or None if there are no rows."""
    return rows.agg(F.max(stamp).cast("string")).first()[0]


def filter_after_watermark(
    rows: DataFrame, mark: str | None, stamp: str = "load_timestamp"
) -> DataFrame:
    """Return rows strictly after the watermark, or all rows if it is None. It is pushed down as a literal."""
    return (
        rows if mark is None else rows.filter(col(stamp) > timestamp_ntz_literal(mark))
    )


def latest_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by `order`. Map-side aggregation reduces a hot key to one row per task."""
    columns = rows.columns
    value_columns = [name for name in columns if name not in key]
    latest = rows.groupBy(*key).agg(
        max_by(struct(*value_columns), struct(*order)).alias("latest")
    )
    return latest.select(
        *(name if name in key else f"latest.{name}" for name in columns)
    )


def deduplicate_by_key(
    rows: DataFrame, key: Sequence[str], dedup_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the equivalent of `dedup_fn(rows)`, which keeps one row per key, shuffling only candidate duplicates.

    The input is read three times, so it must be deterministic.
    """
    if not should_prefilter(rows):
        return dedup_fn(rows)
    duplicate_filter = Sieve.of_repeats(rows, key)
    return duplicate_filter.stopped(rows).unionByName(
        dedup_fn(duplicate_filter.passed(rows))
    )


def should_prefilter(rows: DataFrame) -> bool:
    """Return whether the input is large enough to benefit from a Bloom filter (`Sieve`) before a shuffle."""
    return estimate_scan_bytes(rows) > MAX_UNSPLIT_BYTES


def pack_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Encode the string key columns with `pack_key` before a shuffle."""
    for name in _string_columns(rows, key):
        rows = rows.withColumn(name, pushdown_barrier(pack_key(col(name))))
    return rows


def _string_columns(rows: DataFrame, names: Sequence[str]) -> list[str]:
    return [name for name, dtype in rows.dtypes if name in names and dtype == "string"]


def flag_upsert_states(
    target: DataFrame, changes: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return each target and change row once, flagged as present `before` and/or `after` the upsert.

    `changes` must be a materialized table with one row per key. Keys must not be null.
    """
    changed_keys = changes.select(*key, lit(False).alias("after"))
    existing = (
        look_up(target, changed_keys, key, "left")
        .fillna(True, ["after"])
        .withColumn("before", lit(True))
    )
    return changes.withColumns({"before": lit(False), "after": lit(True)}).unionByName(
        existing
    )


class Sieve:
    """A broadcast Bloom filter, sized for about `count` keys, that filters rows without shuffling them.

    Each key sets four bits of one 64-bit word. False positives are possible. The key columns must have the same
    types on the build and probe sides.
    """

    def __init__(self, fingerprints: DataFrame, key: Sequence[str], count: int):
        self._words = min(count // _KEYS_PER_WORD + 1, _MAX_SIEVE_WORDS)
        word_idx, selector = self._word_and_choice("fingerprint")
        words = (
            fingerprints.groupBy(expr(f"{word_idx} DIV {_BLOCK_WORDS} AS block"))
            .agg(
                expr(
                    f"collect_set(int(shiftleft({word_idx} % {_BLOCK_WORDS}, 24) | {selector})) AS entries"
                )
            )
            .select("block", explode("entries").alias("entry"))
            # Keeping block in the grouping key avoids a second shuffle.
            .groupBy(
                "block",
                expr(f"block * {_BLOCK_WORDS} + shiftright(entry, 24) AS _word"),
            )
            .agg(expr(f"bit_or({_bit_mask_sql('entry')}) AS _bits"))
        )
        self._filter = broadcast(words.drop("block"))
        word_idx, selector = self._word_and_choice(_fingerprint_sql(key))
        self._passes = expr(
            f"{word_idx} = _word AND (({_bit_mask_sql(selector)}) & ~_bits) = 0"
        )

    @classmethod
    def of_keys(cls, keys: DataFrame, count: int) -> "Sieve":
        return cls(
            keys.selectExpr(f"{_fingerprint_sql(keys.columns)} AS fingerprint"),
            keys.columns,
            count,
        )

    @classmethod
    def of_repeats(cls, rows: DataFrame, key: Sequence[str]) -> "Sieve":
        """Build a Bloom filter of duplicate keys, treating nulls as equal. Only fingerprints are shuffled."""
        counts = rows.groupBy(expr(f"{_fingerprint_sql(key)} AS fingerprint")).count()
        return cls(
            counts.filter("count > 1"),
            key,
            estimate_scan_bytes(rows) // _BYTES_PER_DUPLICATE,
        )

    def passed(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key might be in the filter."""
        return rows.join(self._filter, self._passes, "left_semi")

    def stopped(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the filter (the complement of `passed`)."""
        return rows.join(self._filter, self._passes, "left_anti")

    def _word_and_choice(self, fingerprint: str) -> tuple[str, str]:
        return f"pmod({fingerprint}, {self._words})", f"shiftright({fingerprint}, 24)"


def _bit_mask_sql(selector: str) -> str:
    """Return SQL for a 64-bit mask with four bit positions set, taken from the low 24 bits of `selector`."""
    return " | ".join(
        f"shiftleft(1L, int(shiftright({selector}, {shift}) & 63))"
        for shift in (0, 6, 12, 18)
    )


def _fingerprint_sql(key: Sequence[str]) -> str:
    """Return SQL for a 48-bit hash of the key columns. Collisions are rare but possible."""
    return f"shiftrightunsigned(xxhash64({', '.join(f'`{name}`' for name in key)}), 16)"


class KeyLookup:
    """Looks up keys in a large table, using key statistics to pick the join strategy. Null keys never match.

    `rows` should be cheap to read. `cluster_by` is the column that the table's files are sorted by. It defaults to
    the last key column and can be any column functionally dependent on the key. Its values are pushed down as
    literals for data skipping. Small key sets are broadcast, so the table isn't shuffled. Larger ones use a shuffle
    join, with the table prefiltered by a Bloom filter of the keys, and the keys by one of the remaining rows.
    """

    def __init__(
        self, rows: DataFrame, key: Sequence[str], cluster_by: str | None = None
    ):
        self._key = list(key)
        self._column = cluster_by or key[-1]
        self._rows = rows.filter(reduce(and_, map(isnotnull, key)))
        column = col(self._column)
        self._extent = self._rows.agg(
            F.count("*").alias("rows"),
            count_if(column.isNull()).alias("nulls"),
            approx_count_distinct(column, 0.25).alias("values"),
            F.min(column).cast("string").alias("least"),
            F.max(column).cast("string").alias("greatest"),
        ).first()
        self.count = self._extent.rows

    @property
    def are_few(self) -> bool:
        """Whether the key set is small enough to broadcast."""
        return self.count <= MAX_BROADCAST_KEYS

    def matching(self, target: DataFrame) -> DataFrame:
        """Return the target rows that match a key (semi join)."""
        return self._join(target, "left_semi")

    def narrow(self, target: DataFrame) -> DataFrame:
        """Prefilter the target for a join without shuffling it. The result is a superset of `matching`."""
        return self.matching(target) if self.are_few else self._candidates(target)

    def lacking(self, target: DataFrame) -> DataFrame:
        """Return the target rows that match no key (anti join)."""
        return self._join(target, "left_anti")

    def _is_sieved(self, target: DataFrame) -> bool:
        # Key types must match, because equal values of different types hash differently.
        if (
            self.are_few
            or self._rows.select(self._key).dtypes != target.select(self._key).dtypes
        ):
            return False
        return estimate_scan_bytes(target) > MAX_UNSIEVED_BYTES

    def _candidates(self, target: DataFrame) -> DataFrame:
        pruned = target.filter(self._nearby)
        keys = self._rows.select(self._key)
        return (
            Sieve.of_keys(keys, self.count).passed(pruned)
            if self._is_sieved(target)
            else pruned
        )

    def _join(self, target: DataFrame, how: str) -> DataFrame:
        rows, keys = target, self._rows.select(self._key)
        if how == "left_semi":
            rows = self._candidates(target)
            if self._is_sieved(target):
                keys = Sieve.of_keys(rows.select(self._key), self.count).passed(keys)
        if self.are_few:
            return rows.join(broadcast(keys), self._key, how).select(target.columns)
        string_keys = _string_columns(target, _string_columns(keys, self._key))
        # Sample for hot keys upstream of the Bloom filter, since sampling the filtered rows would build it twice.
        pruned = pack_keys(target.filter(self._nearby), string_keys)
        joined = filter_by_keys(
            pack_keys(rows, string_keys),
            pack_keys(keys, string_keys),
            how,
            keys_from=pruned,
        )
        return joined.withColumns(
            {name: unpack_key(col(name)) for name in string_keys}
        ).select(target.columns)

    @cached_property
    def _nearby(self) -> str:
        """A data-skipping predicate that holds for all matching rows and can be checked against Parquet statistics."""
        column = f"`{self._column}`"
        dtype = self._rows.schema[self._column].dataType.simpleString()

        def to_sql_literal(text: str) -> str:
            return f"CAST(string(X'{text.encode().hex()}') AS {dtype})"

        predicates = [f"{column} IS NULL" if self._extent.nulls else "false"]
        if self._extent.least is None:
            return predicates[0]
        if self._extent["values"] <= MAX_SOUGHT_VALUES:
            values = (
                self._rows.selectExpr(f"string({column})")
                .dropna()
                .distinct()
                .take(MAX_SOUGHT_VALUES + 1)
            )
            if len(values) <= MAX_SOUGHT_VALUES:
                return " OR ".join(
                    predicates
                    + [f"{column} = {to_sql_literal(value)}" for (value,) in values]
                )
        lower_bound = to_sql_literal(self._extent.least)
        upper_bound = to_sql_literal(self._extent.greatest)
        return f"{predicates[0]} OR {column} >= {lower_bound} AND {column} <= {upper_bound}"
