"""Pack documents into training sequences using shortest-pack-first histogram packing (SPFHP).

Only the length histogram is collected to the driver, and its size is bounded by the sequence capacity. It is converted
to packing patterns, each a combination of piece lengths and the number of sequences that use it. Pieces are ranked
within each length, and the rank determines a piece's pattern, sequence and offset.

See Krell, Kosec, Perez and Fitzgibbon, "Efficient sequence packing without cross-contamination" (2021).
"""

import heapq
from collections.abc import Iterator, Mapping
from functools import partial
from itertools import groupby
from math import isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    from_json,
    get,
    lit,
    pmod,
    repeat,
    row_number,
    struct,
    unhex,
    when,
    xxhash64,
)

from tallyhouse.llm.arrays import concat_ranges, to_binary
from tallyhouse.llm.byte_bpe import ID_TYPE, DocumentEncoder
from tallyhouse.llm.documents import select_texts
from tallyhouse.llm.tasks import map_batches
from tallyhouse.operators.frames import literal_rows
from tallyhouse.storage.scratch import stage

SEQUENCE_TOKENS = 1024


class PackingPattern(NamedTuple):
    """A combination of piece `lengths` totalling `filled` tokens, and the number of `sequences` that use it."""

    filled: int
    lengths: tuple[int, ...]
    sequences: int


def pack_documents(
    docs: DataFrame, encoder: DocumentEncoder, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize the documents and assign every token to exactly one sequence of at most `capacity` tokens.

    Only documents longer than `capacity` are split, into full sequences and a remainder. Returns one row per piece:
    `doc_id`, `start` (in the document), `length`, `ids` (little-endian unsigned 32-bit integers), `doc_tokens`,
    `sequence_id` (contiguous from 0) and `offset` (in the sequence). The result is independent of partitioning.

    See `documents` for how irregular rows are handled. An empty text yields a piece with only the end-of-document id.
    """
    schema = "doc_id long, start long, length long, ids binary, doc_tokens long"
    pieces = map_batches(
        select_texts(docs),
        partial(_encode_and_split, encoder=encoder, capacity=capacity),
        schema,
    )
    return place_pieces(stage(pieces, compression="zstd"), capacity)


def place_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add `sequence_id` and `offset` to materialized pieces that have a `length` and the key (`doc_id`, `start`)."""
    histogram = dict(pieces.groupBy("length").count().take(capacity + 1))
    fields = dict.fromkeys(
        [
            "length",
            "first_rank",
            "end_rank",
            "first_sequence",
            "first_offset",
            "abreast",
        ],
        "long",
    )
    slots = literal_rows(
        pieces.sparkSession,
        _iter_pattern_slots(shortest_pack_first(histogram, capacity)),
        **fields,
    )
    return (
        _rank_within_lengths(pieces, histogram, capacity)
        .join(broadcast(slots), "length")
        .filter("rank >= first_rank AND rank < end_rank")
        .select(
            *pieces.columns,
            expr("first_sequence + (rank - first_rank) DIV abreast").alias(
                "sequence_id"
            ),
            expr("first_offset + (rank - first_rank) % abreast * length").alias(
                "offset"
            ),
        )
    )


def assemble_sequences(
    packed_pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Concatenate packed pieces into rows of `sequence_id`, `n_tokens`, per-piece `doc_ids` and `offsets`, and `ids`.

    Sequences are padded to `capacity` unless their length is a power of two, which already batches efficiently.
    """
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    pad_length = (
        when(bit_count("n_tokens") == 1, 0)
        .otherwise(capacity - col("n_tokens"))
        .cast("int")
    )
    padding = unhex(repeat(lit(np.array(pad_id, ID_TYPE).tobytes().hex()), pad_length))
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            "n_tokens",
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
            concat(ids, padding).alias("ids"),
        )
    )


def shortest_pack_first(
    histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Assign lengths in descending order to the shortest packs they fit in, opening new packs as needed.

    Each length splits at most one pattern and creates at most two, so there are at most 3 * `capacity` patterns.
    """
    if not all(length and 0 < length <= capacity for length in histogram):
        raise ValueError(f"pieces must have 1 to {capacity} tokens")
    patterns: list[PackingPattern] = []

    def push_pattern(lengths: tuple[int, ...], n_sequences: int) -> None:
        if lengths and n_sequences:
            heapq.heappush(patterns, PackingPattern(sum(lengths), lengths, n_sequences))

    for length, n_remaining in sorted(histogram.items(), reverse=True):
        while n_remaining and patterns and patterns[0].filled + length <= capacity:
            shortest = heapq.heappop(patterns)
            n_assigned = min(n_remaining, shortest.sequences)
            push_pattern((*shortest.lengths, length), n_assigned)
            push_pattern(shortest.lengths, shortest.sequences - n_assigned)
            n_remaining -= n_assigned
        pieces_per_sequence = capacity // length
        push_pattern(
            (length,) * pieces_per_sequence, n_remaining // pieces_per_sequence
        )
        push_pattern((length,) * (n_remaining % pieces_per_sequence), 1)
    return sorted(patterns, reverse=True)


def _iter_pattern_slots(patterns: list[PackingPattern]) -> Iterator[tuple]:
    """Yield each length in each pattern with its rank range, first sequence, first offset and pieces per sequence."""
    next_rank, sequence_id = {}, 0
    for pattern in patterns:
        offset = 0
        for length, run in groupby(pattern.lengths):
            pieces_per_sequence = len(list(run))
            first_rank = next_rank.get(length, 0)
            next_rank[length] = first_rank + pieces_per_sequence * pattern.sequences
            yield length, first_rank, next_rank[
                length
            ], sequence_id, offset, pieces_per_sequence
            offset += pieces_per_sequence * length
        sequence_id += pattern.sequences


def _rank_within_lengths(
    pieces: DataFrame, histogram: Mapping[int, int], capacity: int
) -> DataFrame:
    """Add a 0-based `rank` per length, salting its n pieces into sqrt(n) separately ranked buckets to limit skew."""
    salt_counts = from_json(
        lit(str([isqrt(histogram.get(length, 1)) for length in range(capacity + 1)])),
        "array<long>",
    )
    salted = pieces.withColumn(
        "cell",
        pmod(xxhash64("doc_id", "start"), get(salt_counts, col("length").cast("int"))),
    )
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("cell")
    ) - col("count")
    bucket_offsets = (
        salted.groupBy("length", "cell")
        .count()
        .select("length", "cell", rank_offset.alias("before"))
    )
    local_rank = row_number().over(
        Window.partitionBy("length", "cell").orderBy("doc_id", "start")
    )
    ranked = salted.withColumn("place", local_rank).join(
        bucket_offsets, ["length", "cell"]
    )
    return ranked.withColumn("rank", expr("before + place - 1"))


def _encode_and_split(
    batch: pa.RecordBatch, encoder: DocumentEncoder, capacity: int
) -> dict:
    ids, offsets = encoder.encode(batch["text"])
    piece_counts = -(-np.diff(offsets) // capacity)
    starts = concat_ranges(0, piece_counts) * capacity
    piece_offsets = np.append(np.repeat(offsets[:-1], piece_counts) + starts, len(ids))
    return {
        "doc_id": np.repeat(batch["doc_id"].to_numpy(), piece_counts),
        "start": starts,
        "length": np.diff(piece_offsets),
        "ids": to_binary(ids, piece_offsets),
        "doc_tokens": np.repeat(np.diff(offsets), piece_counts),
    }
