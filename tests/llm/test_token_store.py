import random
import zlib
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc
from pyspark.errors import AnalysisException

from tallyhouse.llm import queries
from tallyhouse.llm.byte_bpe import DocumentEncoder
from tallyhouse.llm.token_store import TokenStore
from tests.llm.corpora import (
    make_edge_case_df,
    collect_by_id,
    make_documents_df,
    random_text,
    repetitive_texts,
)

FRAGMENTS = [" ", "  ", "\n", "\t", "\u00a0", "\u2003", "\x1c", "\x85", "\u3000"]
FRAGMENTS += [
    "a",
    "The",
    "'s",
    "'",
    "é",
    "ж",
    "42",
    "!",
    ".",
    ",",
    "😀",
    "<|endoftext|>",
]


@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=4,
    )
)
@settings(deadline=None, database=None, max_examples=300)
def test_per_word_encoding_matches_full_text_encoding(tokenizer, texts):
    ids, offsets = queries.standard_encoder().encode(pa.array(texts, pa.binary()))
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 0] for text in texts
    ]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


def test_large_batch_of_rare_and_edge_case_words_matches_full_text_encoding(tokenizer):
    rng = random.Random(0)
    fragments = [
        *FRAGMENTS,
        *"×÷ÿàßΩЖ中_<|\r\x00",
        "'ll",
        "\n\n",
        ".\n",
        "tion",
        " re",
        " un",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(5_000)]
    ids, offsets = queries.standard_encoder().encode(pa.array(texts, pa.binary()))
    expected = [
        [*encoding.ids, 0]
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


def test_other_tokenizer_types_fall_back_to_full_text_encoding(tokenizer):
    path = queries.tokenizer_file("word_bpe_49k.json")
    text = "Two  Words, and more"
    ids, _ = DocumentEncoder.from_file(path, end_id=9).encode(
        pa.array([text], pa.binary())
    )
    assert ids.tolist() == [
        *tokenizer.from_file(str(path)).encode(text, add_special_tokens=False).ids,
        9,
    ]


def test_token_ids_round_trip_in_order_across_shards(spark, tmp_path, tokenizer):
    texts = repetitive_texts()
    store = TokenStore(spark, str(tmp_path))
    store.write(
        make_edge_case_df(spark, texts),
        queries.standard_encoder(),
        shard_text_bytes=30_000,
    )

    actual, start = collect_by_id(store.read()), 0
    assert actual.keys() == texts.keys() and store.shards().count() > 3
    for doc_id in sorted(texts):
        ids = [*tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids, 0]
        assert tuple(actual[doc_id]) == (doc_id, start, len(ids), ids)
        start += len(ids)
    files = sorted(Path(store.tokens_folder).glob("*.orc"))
    assert [
        doc_id
        for file in files
        for doc_id in orc.read_table(file)["doc_id"].to_pylist()
    ] == sorted(texts)
    with pytest.raises(AnalysisException):
        store.write(make_documents_df(spark, []), queries.standard_encoder())


def test_orc_files_are_splittable_and_support_predicate_pushdown(spark, tmp_path):
    rng = random.Random(0)
    session = spark.newSession()
    store = TokenStore(session, str(tmp_path))
    docs_df = make_documents_df(
        session, ((2 * i, random_text(rng, 40)) for i in range(6_000))
    )
    store.write(docs_df, queries.standard_encoder(), stripe_bytes=2**16)
    (file,) = Path(store.tokens_folder).glob("*.orc")
    assert (
        orc.ORCFile(file).nstripes > 2 and orc.ORCFile(file).row_index_stride == 1_000
    )

    def count_scanned_rows(doc_id: int) -> int:
        lookup_df = session.read.orc(store.tokens_folder).filter(f"doc_id = {doc_id}")
        lookup_df.collect()
        scan = lookup_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    assert 0 < count_scanned_rows(5_000) <= 1_000
    # This id is within a row group's min/max range, so only the Bloom filter can rule it out.
    assert count_scanned_rows(5_001) == 0
    assert collect_by_id(store.read([5_000, 5_001])).keys() == {5_000}
    session.conf.set("spark.sql.files.maxPartitionBytes", 2**16)
    assert store.read().selectExpr("spark_partition_id()").distinct().count() > 2


def test_stored_token_ids_query_matches_tokenizer(
    spark, corpus_dir, corpus_texts, tokenizer
):
    expected, start = [], 0
    for doc_id, text in sorted(corpus_texts.items()):
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert (
        sorted(map(tuple, queries.stored_token_ids(spark, corpus_dir).collect()))
        == expected
    )
