"""Find a corpus's maximal repeats with a sharded suffix array, and remove text duplicated from earlier documents.

A window is the `min_bytes` bytes starting at any position in a document. A suffix array can be split into independent
shards if equal windows are always routed to the same shard. To do that without shuffling one row per byte:

1. A window's anchor is its minimizer, the fixed-length substring with the smallest hash, so equal windows have equal
   anchors. Anchors are counted across the corpus. A window with a unique anchor cannot be in a repeat and is dropped.
2. Every other window gets a partition key, `home`: the id of the document chunk where its anchor first occurs.
   Adjacent windows of a duplicated passage share a partition key and are shuffled together as one segment.
3. A common anchor is a hot key that may occur in any number of distinct windows. Those windows are counted
   individually, and each is keyed by the smaller chunk where the window itself first occurs.
4. Segments are deduplicated before the shuffle, which bounds the text per partition key however many documents
   repeat it. Partition keys are grouped into shards, and each shard's suffix array is built and scanned in one task.

Hashes are only used for routing. Every match is verified on the actual bytes.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count_if,
    lit,
    pmod,
    sha2,
    struct,
    substring,
    unhex,
    xxhash64,
)

from tallyhouse.llm import arrays
from tallyhouse.llm.documents import select_texts
from tallyhouse.llm.suffix_array import EnhancedSuffixArray, Repeats
from tallyhouse.llm.tally import Block, Blocks, KeyAggregator
from tallyhouse.llm.tasks import map_groups, stage_and_clean_shuffle
from tallyhouse.operators.skew import salted_join
from tallyhouse.storage.scratch import Scratch, stage

MIN_BYTES = 50

# An anchor is common if its count exceeds the threshold. Chunk sizes are in windows, for regular and common anchors.
_COMMON_THRESHOLD = 64
_HOME_WINDOWS = 2**14
_COMMON_HOME_WINDOWS = 2**7

# Windows are hashed in batches of this size so that the arrays fit in the CPU cache.
_WINDOWS_PER_BATCH = 2**14

_SHARDS_PER_BLOCK = 4
_NO_HOME = 0


def maximal_repeats(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Find all occurrences of every maximal repeat of at least `min_bytes` UTF-8 bytes, within or across documents.

    Each row has the `repeat_id`, its `length`, `n_occurrences` and `first_doc_id` (the minimum), and the occurrence's
    `doc_id` and byte `start`. Very long or very frequent repeats are found in parts and then merged. A repeat is left
    as overlapping parts, each with all its occurrences, only where one of the parts also occurs elsewhere.

    See `documents` for how irregular rows are handled. Texts shorter than `min_bytes` produce no rows.
    """
    with Scratch(docs.sparkSession) as scratch:
        segments, shards = _shard_segments(
            Blocks(select_texts(docs)), min_bytes, scratch
        )
        schema = "repeat_id long, length long, n_occurrences long, first_doc_id long, segment binary, offset long"
        segment_matches = map_groups(
            shards, ["shard"], partial(_list_occurrences, min_bytes=min_bytes), schema
        )
        doc_matches = salted_join(segments, segment_matches, "segment").withColumn(
            "start", col("start") + col("offset")
        )
        occurrences = stage(
            doc_matches.select(
                "repeat_id",
                "length",
                "n_occurrences",
                "first_doc_id",
                "doc_id",
                "start",
            )
        )
    return salted_join(
        occurrences.drop("length"), _merge_overlapping_parts(occurrences), "repeat_id"
    ).select(occurrences.columns)


def remove_repeats(
    docs: DataFrame, min_bytes: int = MIN_BYTES, whole_characters: bool = False
) -> DataFrame:
    """Remove from each document every maximal repeat that also occurs in a document with a smaller id.

    Returns each `doc_id` with its `n_bytes`, the maximal `removed` byte ranges (`start`, exclusive `end`), and the
    `kept` bytes. Repeats are detected on the original input, and those confined to one document are retained. With
    `whole_characters`, removed ranges are expanded to character boundaries, so the output is valid UTF-8.

    See `documents` for how irregular rows are handled. Texts under `min_bytes` are unchanged, and nulls become empty.
    """
    blocks = Blocks(select_texts(docs))
    with Scratch(docs.sparkSession) as scratch:
        segments, shards = _shard_segments(blocks, min_bytes, scratch)
        schema = "segment binary, offset long, length long, spared_doc_id long"
        segment_spans = map_groups(
            shards,
            ["shard"],
            partial(_merge_segment_spans, min_bytes=min_bytes),
            schema,
        )
        spans = (
            salted_join(segments, segment_spans, "segment")
            .filter(~col("doc_id").eqNullSafe(col("spared_doc_id")))
            .select("doc_id", (col("start") + col("offset")).alias("start"), "length")
        )
        spans = stage_and_clean_shuffle(Scratch(docs.sparkSession), spans)
    return blocks.apply(
        partial(_remove_spans, whole_characters=whole_characters),
        "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary",
        blocks.assign(spans),
    )


def _merge_overlapping_parts(occurrences: DataFrame) -> DataFrame:
    """Return the first `repeat_id` and merged `length` of each chain of parts that overlap in all their occurrences.

    Such parts share an occurrence signature (`constellation`): the same documents and offsets from the minimum start.
    """
    min_starts = occurrences.groupBy("repeat_id").agg(F.min("start").alias("origin"))
    parts = (
        salted_join(occurrences, min_starts, "repeat_id")
        .groupBy("repeat_id", "length", "first_doc_id", "origin")
        .agg(
            bit_xor(xxhash64("doc_id", col("start") - col("origin"))).alias(
                "constellation"
            )
        )
        .withColumn("end", col("origin") + col("length"))
    )
    window_spec = Window.partitionBy("first_doc_id", "constellation").orderBy(
        "origin", "repeat_id"
    )
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        parts.withColumn("follows_gap", col("origin") > prev_max_end)
        .withColumn("chain", count_if("follows_gap").over(window_spec))
        .groupBy("first_doc_id", "constellation", "chain")
        .agg(
            F.min(struct("origin", "repeat_id")).alias("head"),
            F.max("end").alias("end"),
        )
        .select("head.repeat_id", (col("end") - col("head.origin")).alias("length"))
    )


def _shard_segments(
    blocks: Blocks, min_bytes: int, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Return the occurrences of each `segment`, and the distinct segments with their assigned `shard`."""
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    bytes_per_anchor = (min_bytes - _anchor_bytes(min_bytes) + 2) / 2
    build_windows = partial(_Windows, min_bytes=min_bytes)
    anchor_replies = stage_and_clean_shuffle(
        scratch,
        blocks.exchange(
            lambda block: build_windows(block).anchors,
            ["count", "least"],
            bytes_per_anchor,
        ),
    )
    window_replies = blocks.exchange(
        lambda block, replies: build_windows(block).common(replies)[1],
        ["count", "least"],
        2,
        anchor_replies,
    )
    segments = blocks.apply(
        lambda block, *replies: build_windows(block).segments(*replies),
        "doc_id long, start long, home long, text binary",
        anchor_replies,
        window_replies,
    )
    digest = unhex(substring(sha2("text", 256), 1, 32))
    segments = stage_and_clean_shuffle(scratch, segments.withColumn("segment", digest))
    distinct_segments = segments.groupBy("home", "text").agg(
        F.min("doc_id").alias("first_doc_id"), F.count("*").alias("copies")
    )
    shard = pmod(xxhash64("home"), lit(blocks.count * _SHARDS_PER_BLOCK))
    return segments.select("segment", "doc_id", "start"), distinct_segments.withColumns(
        {"segment": digest, "shard": shard}
    )


class _Windows:
    """The sliding byte windows of a block, identified by start position."""

    def __init__(self, block: Block, min_bytes: int):
        self._block, self._min_bytes = block, min_bytes
        anchor_width = _anchor_bytes(min_bytes)
        n_candidates = min_bytes - anchor_width + 1
        minimizers = _minimizer_hashes(block.data, anchor_width, n_candidates)
        ends = np.maximum(block.offsets[1:] - min_bytes + 1, block.offsets[:-1])
        runs = arrays.run_offsets(
            minimizers,
            np.minimum(np.concatenate([block.offsets, ends]), len(minimizers)),
        )
        in_bounds = runs[:-1] < ends[self._documents(runs[:-1])]
        # Each run of windows counts as one anchor occurrence. Only periodic text has runs longer than `n_candidates`.
        self._starts, self._sizes = _split_runs(
            runs[:-1][in_bounds], np.diff(runs)[in_bounds], n_candidates
        )
        chunk_ids = self._stretches(self._starts, _HOME_WINDOWS)
        self.anchors = KeyAggregator(
            arrays.mix64(minimizers[self._starts]), count=1, least=chunk_ids
        )

    def common(self, anchor_replies: pa.Table) -> tuple[np.ndarray, KeyAggregator]:
        """Return the starts of windows with a common anchor, and an aggregator keyed by their full-window hashes."""
        is_common = self.anchors.total("count", anchor_replies) > _COMMON_THRESHOLD
        starts = arrays.concat_ranges(self._starts[is_common], self._sizes[is_common])
        keys = arrays.mix64(_window_hashes(self._block.data, self._min_bytes, starts))
        return starts, KeyAggregator(
            keys, count=1, least=self._stretches(starts, _COMMON_HOME_WINDOWS)
        )

    def segments(self, anchor_replies: pa.Table, window_replies: pa.Table) -> dict:
        """Return one segment per run of windows with the same partition key. Common anchors use negative keys."""
        block = self._block
        partition_keys = np.full(len(block.data), _NO_HOME)
        is_repeated = self.anchors.total("count", anchor_replies) > 1
        starts = self._starts[is_repeated]
        sizes = self._sizes[is_repeated]
        partition_keys[arrays.concat_ranges(starts, sizes)] = np.repeat(
            self.anchors.total("least", anchor_replies)[is_repeated], sizes
        )
        common_starts, aggregator = self.common(anchor_replies)
        is_repeated = aggregator.total("count", window_replies) > 1
        partition_keys[common_starts] = np.where(
            is_repeated, -aggregator.total("least", window_replies), _NO_HOME
        )

        runs = arrays.run_offsets(partition_keys)
        has_key = partition_keys[runs[:-1]] != _NO_HOME
        starts = runs[:-1][has_key]
        sizes = np.diff(runs)[has_key]
        starts, sizes = _split_runs(
            starts,
            sizes,
            np.where(partition_keys[starts] < 0, _COMMON_HOME_WINDOWS, sizes),
        )
        doc_indices = self._documents(starts)
        lengths = sizes + self._min_bytes - 1
        return {
            "doc_id": block.doc_ids[doc_indices],
            "start": starts - block.offsets[doc_indices],
            "home": partition_keys[starts],
            "text": arrays.to_binary(
                block.data[arrays.concat_ranges(starts, lengths)],
                arrays.sizes_to_offsets(lengths),
            ),
        }

    def _documents(self, positions: np.ndarray) -> np.ndarray:
        """Return the document index of each position. `positions` must be in ascending order."""
        return arrays.offsets_to_parent_indices(
            np.searchsorted(positions, self._block.offsets)
        )

    def _stretches(self, positions: np.ndarray, chunk_size: int) -> np.ndarray:
        """Return a positive, globally unique id for the `chunk_size`-byte document chunk containing each position."""
        offsets = self._block.offsets
        doc_indices = self._documents(positions)
        chunk_offsets = arrays.sizes_to_offsets(np.diff(offsets) // chunk_size + 1)
        return (
            (self._block.number << 32)
            + 1
            + chunk_offsets[doc_indices]
            + (positions - offsets[doc_indices]) // chunk_size
        )


def _anchor_bytes(min_bytes: int) -> int:
    """Return the anchor length. Longer anchors have fewer chance matches, while shorter ones cover more windows."""
    return min_bytes * 5 // 9 + 1


def _sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes starting at each position as a uint64."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


def _hash_uint64(values: np.ndarray, width: int) -> np.ndarray:
    """Hash the first `min(width, 8)` bytes of each value."""
    hashes = values * (arrays.HASH_MULTIPLIERS[0] << 8 * max(8 - width, 0))
    return hashes ^ (hashes >> 32)


def _combine_hashes(hashes_at: Callable[[int], np.ndarray], width: int) -> np.ndarray:
    """Hash strings of `width` bytes by combining the eight-byte hashes returned by `hashes_at(offset)`."""
    hashes = hashes_at(0) * arrays.HASH_MULTIPLIERS[1]
    for offset in range(8, width, 8):
        hashes += hashes_at(min(offset, width - 8))
        hashes *= arrays.HASH_MULTIPLIERS[1]
    return hashes


def _window_hashes(data: np.ndarray, width: int, starts: np.ndarray) -> np.ndarray:
    values = _sliding_uint64(data)
    return _combine_hashes(
        lambda offset: _hash_uint64(values[offset:][starts], width), width
    )


def _minimizer_hashes(data: np.ndarray, width: int, n_candidates: int) -> np.ndarray:
    """Return each window's minimum hash over its `n_candidates` substrings of `width` bytes."""
    values = _sliding_uint64(data)
    minimizers = np.empty(max(len(data) - width - n_candidates + 2, 0), np.uint64)
    for start in range(0, len(minimizers), _WINDOWS_PER_BATCH):
        batch = minimizers[start : start + _WINDOWS_PER_BATCH]
        count = len(batch) + n_candidates - 1
        shifted = sliding_window_view(
            _hash_uint64(values[start : start + count + width - 1], width), count
        )
        batch[:] = _sliding_minimum(
            _combine_hashes(shifted.__getitem__, width), n_candidates
        )
    return minimizers


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _split_runs(
    starts: np.ndarray, sizes: np.ndarray, max_size: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray]:
    """Split runs into parts of at most `max_size` elements."""
    n_parts = -(-sizes // max_size)
    steps = np.repeat(np.broadcast_to(max_size, len(starts)), n_parts)
    part_starts = np.repeat(starts, n_parts) + arrays.concat_ranges(0, n_parts) * steps
    return part_starts, np.minimum(
        steps, np.repeat(starts + sizes, n_parts) - part_starts
    )


def _repeat_groups(
    shard: pa.Table, min_bytes: int
) -> Iterator[tuple[Repeats, np.ndarray]]:
    """Yield batches of the maximal repeats in a shard's segments, with each repeat's minimum document id."""
    suffix_array = EnhancedSuffixArray(*arrays.from_binary(shard["text"]), min_bytes)
    first_doc_ids = shard["first_doc_id"].to_numpy()
    for repeats in suffix_array.maximal_repeats(shard["copies"].to_numpy()):
        yield repeats, np.minimum.reduceat(
            first_doc_ids[repeats.strings], repeats.offsets[:-1]
        )


def _list_occurrences(shard: pa.Table, min_bytes: int) -> dict:
    # Sort so that repeat ids are deterministic across task retries.
    shard = shard.sort_by("segment")
    offsets = arrays.from_binary(shard["text"])[1]
    copy_counts = shard["copies"].to_numpy()
    next_id = shard["shard"][0].as_py() << 32
    batches = [np.empty((6, 0), np.int64)]
    for repeats, first_doc_ids in _repeat_groups(shard, min_bytes):
        n_occurrences = np.add.reduceat(
            copy_counts[repeats.strings], repeats.offsets[:-1]
        )
        repeat_fields = np.stack(
            [
                next_id + np.arange(len(n_occurrences)),
                repeats.lengths,
                n_occurrences,
                first_doc_ids,
            ]
        )
        locations = repeats.strings, repeats.starts - offsets[repeats.strings]
        batches.append(
            np.vstack(
                [
                    repeat_fields[:, arrays.offsets_to_parent_indices(repeats.offsets)],
                    *locations,
                ]
            )
        )
        next_id += len(n_occurrences)
    *repeat_fields, segment_indices, starts = np.hstack(batches).copy()
    columns = dict(
        zip(
            ("repeat_id", "length", "n_occurrences", "first_doc_id"),
            repeat_fields,
            strict=True,
        )
    )
    return columns | {
        "segment": shard["segment"].take(segment_indices),
        "offset": starts,
    }


def _merge_segment_spans(shard: pa.Table, min_bytes: int) -> dict:
    """Merge the repeat spans within each segment before the join fans them out to its copies.

    Repeats also found in an earlier document are removed from every copy. The rest are retained in the first document.
    """
    offsets = arrays.from_binary(shard["text"])[1]
    segment_doc_ids = shard["first_doc_id"].to_numpy()
    # Merge the two kinds separately: spans retained in the first document are shifted into a second offset range.
    doubled_offsets = np.concatenate([offsets[:-1], offsets + offsets[-1]])
    parent_indices = starts = ends = np.empty(0, np.int64)
    for repeats, first_doc_ids in _repeat_groups(shard, min_bytes):
        repeat_indices = arrays.offsets_to_parent_indices(repeats.offsets)
        positions = repeats.starts + offsets[-1] * (
            segment_doc_ids[repeats.strings] == first_doc_ids[repeat_indices]
        )
        starts = np.append(starts, positions)
        ends = np.append(ends, positions + repeats.lengths[repeat_indices])
        parent_indices, starts, ends = arrays.merge_spans(starts, ends, doubled_offsets)
    keep_first, segment_indices = np.divmod(parent_indices, shard.num_rows)
    needs_removal = (keep_first == 0) | (
        shard["copies"].to_numpy()[segment_indices] > 1
    )
    return {
        "segment": shard["segment"].take(segment_indices[needs_removal]),
        "offset": (starts - doubled_offsets[parent_indices])[needs_removal],
        "length": (ends - starts)[needs_removal],
        "spared_doc_id": pa.array(
            segment_doc_ids[segment_indices[needs_removal]],
            mask=keep_first[needs_removal] == 0,
        ),
    }


def _remove_spans(block: Block, spans: pa.Table, whole_characters: bool) -> dict:
    starts = (
        block.offsets[np.searchsorted(block.doc_ids, spans["doc_id"].to_numpy())]
        + spans["start"].to_numpy()
    )
    ends = starts + spans["length"].to_numpy()
    if whole_characters:
        is_continuation = np.append(block.data & 0xC0 == 0x80, False)
        is_continuation[block.offsets] = False
        for _ in range(3):
            starts = starts - is_continuation[starts]
            ends = ends + is_continuation[ends]
    doc_indices, starts, ends = arrays.merge_spans(starts, ends, block.offsets)
    removed_before = arrays.sizes_to_offsets(ends - starts)[
        np.searchsorted(starts, block.offsets)
    ]
    kept_bytes = block.data[arrays.outside_spans_mask(starts, ends, len(block.data))]
    return {
        "doc_id": block.doc_ids,
        "n_bytes": np.diff(block.offsets),
        "removed": arrays.to_span_lists(doc_indices, starts, ends, block.offsets),
        "kept": arrays.to_binary(kept_bytes, block.offsets - removed_before),
    }
