import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import queries
from tallyhouse.llm.packing import (
    PackingPattern,
    assemble_sequences,
    pack_documents,
    shortest_pack_first,
)
from tests.llm.corpora import make_edge_case_df, repetitive_texts


def group_contiguous_pieces(pieces: list, key: str, offset_col: str) -> dict[int, list]:
    """Group pieces by `key` in `offset_col` order, asserting that each group is contiguous from offset 0."""
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[offset_col]):
        groups[piece[key]].append(piece)
    for group in groups.values():
        assert [piece[offset_col] for piece in group] == [
            0,
            *accumulate(piece.length for piece in group[:-1]),
        ]
    return groups


@given(st.dictionaries(st.integers(1, 32), st.integers(1, 10**9)))
@settings(deadline=None, database=None)
def test_patterns_preserve_length_histogram(histogram):
    patterns = shortest_pack_first(histogram, 32)
    packed_counts = Counter()
    for pattern in patterns:
        assert pattern.filled == sum(pattern.lengths) <= 32
        for length in pattern.lengths:
            packed_counts[length] += pattern.sequences
    assert packed_counts == histogram and len(patterns) <= 3 * 32


def test_assigns_each_length_to_shortest_pack_that_fits():
    assert shortest_pack_first({7: 1, 6: 2, 3: 1, 1: 1}, 10) == [
        PackingPattern(9, (6, 3), 1),
        PackingPattern(7, (7,), 1),
        PackingPattern(7, (6, 1), 1),
    ]
    assert shortest_pack_first({3: 7}, 10) == [
        PackingPattern(9, (3, 3, 3), 2),
        PackingPattern(3, (3,), 1),
    ]
    with pytest.raises(ValueError):
        shortest_pack_first({11: 1}, 10)


def test_each_token_is_packed_into_exactly_one_sequence(spark, tokenizer):
    texts = repetitive_texts()
    packed_df = pack_documents(
        make_edge_case_df(spark, texts), queries.standard_encoder(), capacity=96
    )
    pieces = packed_df.collect()

    documents = group_contiguous_pieces(pieces, "doc_id", "start")
    assert documents.keys() == texts.keys()
    for doc_id, group in documents.items():
        ids = [*tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids, 0]
        assert b"".join(piece.ids for piece in group) == np.array(ids, "<u4").tobytes()
        assert {piece.doc_tokens for piece in group} == {len(ids)}

    sequences = group_contiguous_pieces(pieces, "sequence_id", "offset")
    assembled = assemble_sequences(packed_df, 96, pad_id=7).collect()
    assert sorted(row.sequence_id for row in assembled) == list(range(len(sequences)))
    for row in assembled:
        padding = 0 if row.n_tokens.bit_count() == 1 else 96 - row.n_tokens
        assert row.n_tokens <= 96 and row.doc_ids == [
            piece.doc_id for piece in sequences[row.sequence_id]
        ]
        assert (
            row.ids
            == b"".join(piece.ids for piece in sequences[row.sequence_id])
            + b"\7\0\0\0" * padding
        )


def test_packed_pieces_query_packs_corpus_with_little_padding(
    spark, corpus_dir, corpus_texts, tokenizer
):
    pieces = queries.packed_pieces(spark, corpus_dir).collect()
    documents = group_contiguous_pieces(pieces, "doc_id", "start")
    for doc_id, text in corpus_texts.items():
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        expected = [
            zlib.crc32(ids[start : start + 1024]) for start in range(0, len(ids), 1024)
        ]
        assert [piece.ids_crc32 for piece in documents[doc_id]] == expected
    sequence_lengths = [
        sum(piece.length for piece in group)
        for group in group_contiguous_pieces(pieces, "sequence_id", "offset").values()
    ]
    assert max(sequence_lengths) == 1024 and np.mean(sequence_lengths) > 0.99 * 1024
