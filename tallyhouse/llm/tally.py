"""Corpus-wide aggregation of high-cardinality keys, with nearly one key per word.

One Spark row per key would be many times larger than the text. Instead, documents are hash-partitioned into blocks,
and keys are shuffled in packed arrays:

1. Each block pre-aggregates its keys and sends every distinct key once to its hash bucket.
2. Each bucket merges the partial aggregates and replies for the keys that it received more than once.
3. A later pass over the block recomputes the same keys and reads their global aggregates from the replies.

Blocks and buckets have a bounded expected size, and their number scales with the corpus. Even for a hot key, the
bucket receives only one entry per block.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64

from tallyhouse.llm.arrays import (
    from_binary,
    sizes_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    run_offsets,
    to_binary,
)
from tallyhouse.llm.tasks import (
    BATCH_BYTES,
    ROW_BYTES,
    apply_to_group,
    map_groups,
    ship_package,
)

# Counts saturate at this value so that they fit in one byte.
MAX_COUNT = 255

# Supported aggregations, as name -> (value dtype, combine function).
_AGGREGATIONS = {
    "count": (np.uint8, np.add),
    "least": (np.int64, np.minimum),
    "greatest": (np.int64, np.maximum),
}
_BUCKET_KEYS = 2**20


class KeyAggregator:
    """Aggregates values by 64-bit key.

    `values` gives each occurrence's input to the `count` (sum), `least` (min) or `greatest` (max) aggregation.
    Within a bucket, keys are identified by their low 32 bits, so about one in 4,000 collides and shares its aggregates.
    If collisions matter, pass a second, independent 64-bit hash of each occurrence as `fingerprints`.
    """

    def __init__(
        self,
        keys: np.ndarray,
        fingerprints: np.ndarray | None = None,
        **values: np.ndarray | int,
    ):
        order = np.argsort(keys)
        group_offsets = run_offsets(keys[order])
        self.first_occurrences = np.minimum.reduceat(order, group_offsets[:-1])
        self._keys = keys[self.first_occurrences]
        self._fingerprints = (
            None if fingerprints is None else fingerprints[self.first_occurrences]
        )
        self._places = np.empty(len(keys), np.int32)
        self._places[order] = offsets_to_parent_indices(group_offsets)
        self._repeated = np.diff(group_offsets) > 1
        self._values = {}
        for name, inputs in values.items():
            dtype, combine = _AGGREGATIONS[name]
            combined = combine.reduceat(
                np.broadcast_to(inputs, len(keys))[order],
                group_offsets[:-1],
                dtype=np.int64,
            )
            self._values[name] = np.minimum(combined, np.iinfo(dtype).max).astype(dtype)

    def total(self, name: str, replies: pa.Table) -> np.ndarray:
        """Return the corpus-wide `name` aggregate for each occurrence's key."""
        aggregates = self._values[name].copy()
        aggregates[from_binary(replies["places"], np.int32)[0]] = from_binary(
            replies[name], aggregates.dtype
        )[0]
        return aggregates[self._places]

    def requests(self, block: int, buckets: int) -> dict:
        """Pack the partial aggregates into one request row per non-empty bucket."""
        bucket_ids = ((self._keys >> 32) * np.uint64(buckets) >> 32).astype(np.int64)
        bucket_offsets = run_offsets(bucket_ids)
        fingerprints = (
            self._keys.astype(np.uint32)
            if self._fingerprints is None
            else self._fingerprints
        )
        return {
            "bucket": bucket_ids[bucket_offsets[:-1]],
            "block": np.full(len(bucket_offsets) - 1, block),
            "first_place": bucket_offsets[:-1],
            "size": np.diff(bucket_offsets),
            "fingerprints": to_binary(fingerprints, bucket_offsets),
            **{
                name: to_binary(values, bucket_offsets)
                for name, values in self._values.items()
            },
        }

    @classmethod
    def replies(cls, requests: pa.Table) -> dict:
        """Merge one bucket's requests and return a reply row for each block with keys received more than once."""
        sizes = requests["size"].to_numpy()
        packed, _ = from_binary(requests["fingerprints"])
        names = [name for name in requests.column_names if name in _AGGREGATIONS]
        values = {
            name: from_binary(requests[name], _AGGREGATIONS[name][0])[0]
            for name in names
        }
        merged = cls(packed.view(f"u{len(packed) // sizes.sum()}"), **values)
        repeated_indices = np.flatnonzero(merged._repeated[merged._places])
        request_indices = (
            np.searchsorted(sizes_to_offsets(sizes), repeated_indices, "right") - 1
        )
        reply_offsets = run_offsets(request_indices)
        return {
            "block": requests["block"].to_numpy()[request_indices[reply_offsets[:-1]]],
            "places": to_binary(
                concat_ranges(requests["first_place"].to_numpy(), sizes)[
                    repeated_indices
                ].astype(np.int32),
                reply_offsets,
            ),
            **{
                name: to_binary(
                    merged._values[name][merged._places[repeated_indices]],
                    reply_offsets,
                )
                for name in names
            },
        }


@dataclass
class Block:
    """A block of documents, with `rows` sorted by `doc_id` and their texts concatenated in `data`."""

    number: int
    rows: pa.Table
    doc_ids: np.ndarray
    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> "Block":
        rows = rows.sort_by("doc_id")
        return cls(
            rows["block"][0].as_py(),
            rows,
            rows["doc_id"].to_numpy(),
            *from_binary(rows["text"]),
        )


class Blocks:
    """Texts hash-partitioned into blocks by `doc_id`, so that blocks are stable across passes and retries."""

    def __init__(self, texts: DataFrame):
        self.total_bytes = (
            texts.agg(F.sum(octet_length("text") + ROW_BYTES)).first()[0] or 1
        )
        self.count = math.ceil(self.total_bytes / BATCH_BYTES)
        self._rows = self.assign(texts)

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add a `block` column derived from each row's `doc_id`."""
        return rows.withColumn("block", pmod(xxhash64("doc_id"), lit(self.count)))

    def apply(
        self, func: Callable[..., dict], schema: str, *side_inputs: DataFrame
    ) -> DataFrame:
        """Map each `Block` to output columns with `func`, which also receives the block's rows from each side input."""
        if not side_inputs:
            return map_groups(
                self._rows, ["block"], lambda rows: func(Block.of(rows)), schema
            )
        side_indices = range(len(side_inputs))

        def process_cogroup(rows, side_rows):
            side_tables = (
                side_rows.filter(pc.equal(side_rows["side"], index))
                for index in side_indices
            )
            return apply_to_group(func, Block.of(rows), *side_tables)

        ship_package(self._rows.sparkSession)
        tagged_dfs = (
            side_df.withColumn("side", lit(index))
            for index, side_df in enumerate(side_inputs)
        )
        union_df = reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            tagged_dfs,
        )
        return (
            self._rows.groupBy("block")
            .cogroup(union_df.groupBy("block"))
            .applyInArrow(process_cogroup, schema)
        )

    def exchange(
        self,
        build_aggregator: Callable[..., KeyAggregator],
        names: Sequence[str],
        bytes_per_key: float,
        *side_inputs: DataFrame,
    ) -> DataFrame:
        """Merge the named values of every block's `KeyAggregator`. Return the replies, a side input for later passes."""
        n_buckets = math.ceil(self.total_bytes / bytes_per_key / _BUCKET_KEYS)
        aggregate_schema = ", ".join(f"{name} binary" for name in names)
        requests = self.apply(
            lambda block, *side_tables: build_aggregator(block, *side_tables).requests(
                block.number, n_buckets
            ),
            f"bucket long, block long, first_place long, size long, fingerprints binary, {aggregate_schema}",
            *side_inputs,
        )
        return map_groups(
            requests,
            ["bucket"],
            KeyAggregator.replies,
            f"block long, places binary, {aggregate_schema}",
        )
