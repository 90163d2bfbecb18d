"""Queries that run each operator with its production settings on a full table from an input directory.

Texts and token ids are reported as digests so that runs can be compared cheaply. Tokenizer files are loaded from the
directory set in the `TOKENIZER_DIR` environment variable.
"""

import os
import posixpath
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import aggregate, col, crc32, lit, sha2, size

from tallyhouse.llm.byte_bpe import ID_TYPE, DocumentEncoder
from tallyhouse.llm.digest_index import DigestIndex
from tallyhouse.llm.importance import select_by_quality
from tallyhouse.llm.language_id import LanguageModel
from tallyhouse.llm.near_duplicates import group_near_duplicates
from tallyhouse.llm.neighbours import VectorIndex
from tallyhouse.llm.packing import pack_documents
from tallyhouse.llm.repeated_windows import remove_repeated_windows
from tallyhouse.llm.repeats import remove_repeats
from tallyhouse.llm.sentence_pieces import encode_n_best
from tallyhouse.llm.tasks import map_batches
from tallyhouse.llm.token_store import TokenStore
from tallyhouse.session import shuffle_partitions
from tallyhouse.storage.scratch import Scratch


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(posixpath.join(sf_dir, f"{name}.parquet"))


def tokenizer_file(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def standard_encoder() -> DocumentEncoder:
    """Load the byte-level BPE encoder, with a vocabulary of 50,257 and id 0 as the end-of-document token."""
    return DocumentEncoder.from_file(tokenizer_file("byte_bpe_50k.json"))


def stored_token_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the tokenized corpus to ORC, then read it back and return each document's token range and checksum."""
    store = TokenStore(spark, Scratch(spark).folder)
    store.write(read_table(spark, sf_dir, "documents"), standard_encoder())
    return map_batches(
        store.read(),
        _with_checksums,
        "doc_id long, start long, n_tokens long, ids_crc32 long",
    )


def repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure how much of each document consists of substrings of at least 50 bytes seen in an earlier document."""
    return remove_repeats(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        _total_length("removed").alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure how much of each document consists of spans of at least 20 words seen earlier in it or in another."""
    return remove_repeated_windows(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_words",
        _total_length("removed").alias("n_removed"),
        sha2("text", 256).alias("kept_sha256"),
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token training sequences and return each piece's sequence and offset."""
    return pack_documents(
        read_table(spark, sf_dir, "documents"), standard_encoder()
    ).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add the corpus to a new digest index and map each document to its canonical copy."""
    index = DigestIndex(spark, Scratch(spark).folder, buckets=shuffle_partitions(spark))
    return index.add(read_table(spark, sf_dir, "documents"))


def best_segmentations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the four best SentencePiece segmentations of each document, each with a round-trip decoding check."""
    model = tokenizer_file("piece_bpe_32k.model").read_bytes()
    return encode_n_best(read_table(spark, sf_dir, "documents"), model).select(
        "doc_id",
        "rank",
        "score",
        "n_pieces",
        crc32("ids").alias("ids_crc32"),
        "round_trip",
    )


def quality_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Weight documents by similarity to those labelled high quality, and flag the ones selected by resampling."""
    return select_by_quality(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for each embedding whose id is divisible by 20."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    return VectorIndex.build(embeddings).search(embeddings.filter("vec_id % 20 = 0"))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents using five-word shingles and a Jaccard threshold of 0.75."""
    return group_near_duplicates(read_table(spark, sf_dir, "documents"))


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a language classifier on two thirds of the documents and predict on all, including the held-out third."""
    docs = read_table(spark, sf_dir, "documents")
    is_held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    predictions = LanguageModel.fit(docs.filter(~is_held_out)).predict(docs)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def _total_length(spans_column: str) -> Column:
    return aggregate(
        spans_column,
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )


def _with_checksums(stored: pa.RecordBatch) -> dict:
    ids = stored["ids"].flatten().to_numpy().view(ID_TYPE)
    checksums = map(
        zlib.crc32,
        np.split(ids, np.cumsum(stored["ids"].value_lengths().to_numpy())[:-1]),
    )
    columns = {name: stored[name] for name in ("doc_id", "start", "n_tokens")}
    return columns | {"ids_crc32": np.fromiter(checksums, np.int64)}
