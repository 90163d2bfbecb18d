from itertools import islice

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from tallyhouse.llm import queries
from tallyhouse.llm.arrays import from_binary
from tallyhouse.llm.piece_lattice import Lattices, Vocabulary
from tallyhouse.llm.sentence_pieces import decode, encode_n_best
from tests.llm.corpora import make_edge_case_df, make_documents_df, repetitive_texts

SHORT_TEXTS = [
    "a",
    "the",
    "to be or",
    "in in in",
    "über  all ",
    " x\ny",
    "1 2",
    "hello",
    "th1er,in\ner",
]

# Protobuf message that sets the trainer's model type to unigram when appended to a serialized model.
AS_UNIGRAM = b"\x12\x02\x18\x01"


@pytest.fixture(scope="module")
def model() -> bytes:
    return queries.tokenizer_file("piece_bpe_32k.model").read_bytes()


def all_segmentations(
    processor: SentencePieceProcessor, text: str
) -> dict[tuple[int, ...], float]:
    """Map every segmentation of `text` to its score. Spaces must already be replaced with the U+2581 marker."""
    if not text:
        return {(): 0.0}
    segmentations = {}
    for end in range(1, len(text) + 1):
        ids = (processor.piece_to_id(text[:end]),)
        score = processor.get_score(ids[0])
        if processor.is_unknown(ids[0]):
            if end > 1:
                continue
            ids, score = (
                tuple(
                    processor.piece_to_id(f"<0x{byte:02X}>")
                    for byte in text[0].encode()
                ),
                -1e9 - 10,
            )
        segmentations |= {
            ids + suffix_ids: score + suffix_score
            for suffix_ids, suffix_score in all_segmentations(
                processor, text[end:]
            ).items()
        }
    return segmentations


@pytest.mark.parametrize("n_best", [1, 2, 12])
def test_n_best_segmentations_match_brute_force(spark, model, n_best):
    processor = SentencePieceProcessor(model_proto=model)
    rows = sorted(
        encode_n_best(
            make_documents_df(spark, enumerate(SHORT_TEXTS)), model, n_best
        ).collect()
    )
    for doc_id, text in enumerate(SHORT_TEXTS):
        expected = all_segmentations(processor, f" {text}".replace(" ", "▁"))
        actual = {
            tuple(np.frombuffer(row.ids, "<u4").tolist()): row.score
            for row in rows
            if row.doc_id == doc_id
        }
        assert list(actual.values()) == sorted(expected.values(), reverse=True)[:n_best]
        assert actual.items() <= expected.items()
        assert {processor.decode(list(ids)) for ids in actual} == {text}


def test_lattice_search_matches_sentencepiece_on_unigram_model(model):
    text = "the interesting nation"
    expected = SentencePieceProcessor(
        model_proto=model + AS_UNIGRAM
    ).nbest_encode_as_ids(text, 8)
    paths = islice(
        Lattices(
            Vocabulary(model), *from_binary(pa.array([f" {text}".encode()]))
        ).paths(0),
        8,
    )
    assert [[piece_id for _, piece_id in path] for _, path in paths] == expected


def test_segmentations_of_edge_case_and_long_texts_round_trip(spark, model):
    texts = repetitive_texts()
    encoded_df = encode_n_best(make_edge_case_df(spark, texts), model)
    decoded_rows = decode(encoded_df, model).collect()
    assert {(row.doc_id, row.text) for row in decoded_rows} == {
        (doc_id, text or "") for doc_id, text in texts.items()
    }
    rows = encoded_df.collect()
    assert all(row.round_trip for row in rows) and len(
        {(row.doc_id, row.ids) for row in rows}
    ) == len(rows)
    assert {row[1:4] for row in rows if not texts[row.doc_id]} == {(1, 0.0, 0)}


def test_decode_handles_nulls_non_text_ids_and_invalid_utf8(spark, model):
    lead_byte_id = 3 + 0xC3
    rows = [
        (0, None),
        (1, np.array([1, 2, 10**6], "<u4").tobytes()),
        (2, np.array([lead_byte_id], "<u4").tobytes()),
    ]
    decoded_df = decode(
        spark.createDataFrame(rows, "doc_id long, ids binary"), model, keys=["doc_id"]
    )
    assert dict(decoded_df.collect()) == {0: "", 1: "", 2: "\ufffd"}


def test_best_segmentations_query_ranks_and_round_trips_every_document(
    spark, corpus_dir, corpus_texts
):
    result_pdf = (
        queries.best_segmentations(spark, corpus_dir)
        .toPandas()
        .sort_values(["doc_id", "rank"])
    )
    assert set(result_pdf.doc_id) == corpus_texts.keys() and result_pdf.round_trip.all()
    assert result_pdf.groupby("doc_id").score.is_monotonic_decreasing.all()
