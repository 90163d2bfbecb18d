"""N-best SentencePiece encoding of whole documents, and decoding.

Text is split into words at boundaries that no piece can span, such as before a space, so a document's lattice is the
concatenation of its word lattices. The forward pass runs once per distinct word. Only the N - 1 word occurrences with
the smallest margin between their best and second-best scores can vary among the N best, since changing any other word
is no better than those N - 1 alternatives. The backward search runs only over the lattice of these candidate words.
"""

from bisect import bisect_right
from collections.abc import Sequence
from functools import lru_cache, partial
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8

from tallyhouse.llm.arrays import (
    from_binary,
    sizes_to_offsets,
    offsets_to_parent_indices,
    to_binary,
)
from tallyhouse.llm.byte_bpe import ID_TYPE
from tallyhouse.llm.documents import select_texts
from tallyhouse.llm.piece_lattice import Lattices, Vocabulary
from tallyhouse.llm.tasks import map_batches
from tallyhouse.llm.words import WordCache, Words

N_BEST = 4

_SPACE = ord(" ")


def encode_n_best(docs: DataFrame, model: bytes, n_best: int = N_BEST) -> DataFrame:
    """Return up to `n_best` segmentations per document, ranked by highest total piece score.

    `model` is the content of a model file. For a unigram model, the top segmentation matches SentencePiece's output.
    A BPE model scores pieces by merge rank, so the top segmentation may differ from greedy merging. Text is prefixed
    with a space and is not normalised, so decoding is always lossless.

    Returns `doc_id`, `rank` (1-based), `score`, `n_pieces`, `ids` (little-endian unsigned 32-bit integers), and
    `round_trip`, which is true if decoding the ids reproduced the text. Ties are broken deterministically.
    See `documents` for how irregular rows are handled. An empty text has one segmentation with no pieces.
    """
    if n_best < 1:
        raise ValueError("n_best must be positive")
    schema = "doc_id long, rank int, score double, n_pieces long, ids binary, round_trip boolean"
    return map_batches(
        select_texts(docs), partial(_encode, model=model, n_best=n_best), schema
    )


def decode(
    encoded: DataFrame, model: bytes, keys: Sequence[str] = ("doc_id", "rank")
) -> DataFrame:
    """Return each row's `keys` columns and the `text` decoded from its `ids`.

    Null `ids` are treated as empty. Control and out-of-vocabulary ids are skipped, and invalid UTF-8 bytes become
    the replacement character.
    """

    def decode_batch(batch: pa.RecordBatch) -> dict:
        return {key: batch[key] for key in keys} | {
            "text": _decode(batch["ids"], _load_model(model)[0])
        }

    ids_df = encoded.select(*keys, coalesce("ids", lit(b"")).alias("ids"))
    decoded = map_batches(
        ids_df,
        decode_batch,
        ids_df.withColumnRenamed("ids", "text").schema.toNullable().toDDL(),
    )
    return decoded.withColumn("text", make_valid_utf8(col("text").cast("string")))


@lru_cache(maxsize=1)
def _load_model(model: bytes) -> tuple[Vocabulary, WordCache]:
    """Return the vocabulary and a per-process cache of each word's best piece ids, score and margin."""
    vocabulary = Vocabulary(model)

    def segment_words(words: pa.BinaryArray) -> dict:
        lattices = Lattices(vocabulary, *from_binary(words))
        ids, offsets, margins = lattices.best_paths()
        return {
            "ids": to_binary(ids, offsets),
            "score": lattices.best_scores,
            "margin": margins,
        }

    return vocabulary, WordCache(segment_words)


def _encode(batch: pa.RecordBatch, model: bytes, n_best: int) -> dict:
    vocabulary, word_cache = _load_model(model)
    data, offsets = from_binary(batch["text"])
    is_nonempty = np.diff(offsets) > 0
    data = np.insert(data, offsets[:-1][is_nonempty], _SPACE)
    offsets = offsets + sizes_to_offsets(is_nonempty)
    words = Words.cut_at(data, offsets, vocabulary.breaks(data))
    best_paths = word_cache.look_up(words)
    (best_ids, id_offsets), margins = (
        from_binary(best_paths["ids"], ID_TYPE),
        best_paths["margin"].to_numpy(),
    )
    best_scores = np.bincount(
        offsets_to_parent_indices(words.offsets),
        best_paths["score"].to_numpy(),
        batch.num_rows,
    )

    doc_spans = list(pairwise(words.offsets))
    candidates = [
        first + np.sort(np.argsort(margins[first:stop], stable=True)[: n_best - 1])
        for first, stop in doc_spans
    ]
    data, offsets = from_binary(words.strings.take(np.concatenate(candidates)))
    doc_offsets = sizes_to_offsets(np.fromiter(map(len, candidates), np.int64))
    lattices = Lattices(vocabulary, data, offsets[doc_offsets], words=offsets)
    rows = []
    for doc_index, ((first, stop), doc_candidates) in enumerate(
        zip(doc_spans, candidates, strict=True)
    ):
        fixed_spans = zip(
            id_offsets[[first, *doc_candidates + 1]],
            id_offsets[[*doc_candidates, stop]],
            strict=True,
        )
        fixed_ids = [best_ids[start:end].tobytes() for start, end in fixed_spans]
        word_ends = (
            offsets[doc_offsets[doc_index] + 1 : doc_offsets[doc_index + 1] + 1]
            - offsets[doc_offsets[doc_index]]
        ).tolist()
        for rank, (loss, path) in enumerate(
            islice(lattices.paths(doc_index), n_best), 1
        ):
            rows.append(
                (
                    doc_index,
                    rank,
                    best_scores[doc_index] - loss,
                    _splice(fixed_ids, word_ends, path),
                )
            )

    doc_indices, ranks, scores, ids = (
        pa.array(column) for column in zip(*rows, strict=True)
    )
    return {
        "doc_id": batch["doc_id"].take(doc_indices),
        "rank": ranks.cast(pa.int32()),
        "score": scores,
        "n_pieces": np.diff(from_binary(ids, ID_TYPE)[1]),
        "ids": ids,
        "round_trip": pc.equal(
            _decode(ids, vocabulary), batch["text"].take(doc_indices)
        ),
    }


def _splice(
    fixed_ids: list[bytes], word_ends: list[int], path: list[tuple[int, int]]
) -> bytes:
    """Interleave the piece ids of a path through the candidate words with the fixed ids of the surrounding spans."""
    parts = [[span_ids] for span_ids in fixed_ids]
    for start, piece_id in path:
        parts[bisect_right(word_ends, start)].append(
            piece_id.to_bytes(ID_TYPE.itemsize, "little")
        )
    return b"".join(map(b"".join, parts))


def _decode(packed_ids: pa.Array, vocabulary: Vocabulary) -> pa.BinaryArray:
    ids, offsets = from_binary(packed_ids, ID_TYPE)
    data, piece_offsets = from_binary(
        vocabulary.surfaces.take(np.minimum(ids, len(vocabulary.surfaces) - 1))
    )
    offsets = piece_offsets[offsets]
    has_leading_space = (np.diff(offsets) > 0) & (
        np.append(data, np.uint8(0))[offsets[:-1]] == _SPACE
    )
    return to_binary(
        np.delete(data, offsets[:-1][has_leading_space]),
        offsets - sizes_to_offsets(has_leading_space),
    )
